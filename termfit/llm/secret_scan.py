"""Detect and redact credentials in text using only column expressions, without a shuffle.

High-recall patterns find candidates, and a random forest filters out the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    count_if,
    get,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from termfit.errors import EmptyInputError
from termfit.llm.expressions import let, prefix_sums
from termfit.llm.forest import Forest, train_forest
from termfit.llm.secret_features import CANDIDATE_PATTERN, extract_features
from termfit.llm.stages import checkpoint_and_measure


def train_secret_forest(
    findings_df: DataFrame,
    max_findings: int = 100_000,
    n_trees: int = 31,
    max_depth: int = 12,
) -> Forest:
    """Train a random forest on labelled findings to classify candidate secrets.

    Args:
        findings_df: DataFrame with ``value``, ``before`` and ``after`` (the surrounding text),
            ``path`` and the boolean label ``is_secret``. Rows with a null value or label are
            dropped, and other nulls are treated as empty strings.
        max_findings: Maximum number of training rows, sampled by hash.
        n_trees: Number of trees.
        max_depth: Maximum number of splits from a root to a leaf.

    Raises:
        EmptyInputError: If the findings do not include both secrets and false positives.
    """
    valid_df = findings_df.select("value", "before", "after", "path", "is_secret")
    valid_df = valid_df.dropna(subset=["value", "is_secret"])
    sample_df = valid_df.orderBy(xxhash64(*valid_df.columns)).limit(max_findings)
    features = extract_features(
        sample_df.value, sample_df.before, sample_df.after, sample_df.path
    )
    examples = sample_df.select(
        features.alias("features"), sample_df.is_secret.alias("label")
    )
    examples = checkpoint_and_measure(examples, n_secrets=count_if("label"))
    if not 0 < examples.totals["n_secrets"] < examples.n_rows:
        raise EmptyInputError(
            "the findings must include both secrets and false positives"
        )
    return train_forest(examples.rows, n_trees, max_depth)


def scan_secrets(
    text: Column | str,
    path: Column | str,
    forest: Forest,
    min_vote_share: float = 0.5,
    replacement: str = "[SECRET]",
) -> Column:
    """Scan each row's full text for secrets and redact them.

    Rows are processed independently. A null text or path is treated as an empty string.

    Args:
        text: Text column to scan.
        path: Column with the text's file path or source name.
        forest: Model returned by :func:`train_secret_forest`.
        min_vote_share: Minimum fraction of trees that must classify a candidate as a secret.
        replacement: String that replaces each secret in the redacted text.

    Returns:
        A struct of ``findings`` and the redacted ``text``. There is one finding per candidate, with
        its ``start`` (zero-based, in code points), ``length``, ``vote_share`` and ``is_secret``.
    """
    text, path = (coalesce(column, lit("")) for column in (text, path))

    def classify_candidates(candidates: Column, gaps: Column) -> Column:
        def featurize(value: Column, i: Column) -> Column:
            return extract_features(value, get(gaps, i), get(gaps, i + 1), path)

        vote_shares = forest.vote_shares(transform(candidates, featurize))
        return let(vote_shares, lambda scores: build_result(candidates, gaps, scores))

    def build_result(candidates: Column, gaps: Column, scores: Column) -> Column:
        def build_finding(end: Column, i: Column) -> Column:
            length = F.length(get(candidates, i))
            score = get(scores, i)
            return struct(
                (end - length).alias("start"),
                length.alias("length"),
                score.alias("vote_share"),
                (score >= min_vote_share).alias("is_secret"),
            )

        def redact(gap: Column, i: Column) -> Column:
            masked = when(get(scores, i) >= min_vote_share, replacement)
            return concat_ws("", gap, masked.otherwise(get(candidates, i)))

        segment_lengths = transform(
            candidates, lambda value, i: F.length(get(gaps, i)) + F.length(value)
        )
        findings = transform(prefix_sums(segment_lengths), build_finding)
        redacted = array_join(transform(gaps, redact), "")
        return struct(findings.alias("findings"), redacted.alias("text"))

    def scan(candidates: Column) -> Column:
        gaps = when(size(candidates) > 0, split(text, CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return let(gaps, lambda bound_gaps: classify_candidates(candidates, bound_gaps))

    return let(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), scan)
