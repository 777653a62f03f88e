"""Operators for a change data capture (CDC) feed of upserts and deletes to a corpus.

*Changes* have ``change_id``, ``file_id``, ``is_deleted``, ``changed_at`` and the file's full new
``text``. Rows with the same ``change_id`` are duplicate deliveries. A file's changes are applied in
:data:`CHANGE_ORDER`, regardless of arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    map_from_entries,
    map_zip_with,
    max_by,
    struct,
)

from termfit.functions.numbers import square
from termfit.functions.text import term_counts
from termfit.functions.vectors import cosine
from termfit.operators.tfidf import corpus_idf
from termfit.plans.joins import look_up
from termfit.plans.ordering import with_previous

CHANGE_ORDER = ("changed_at", "change_id")


def deduplicate_writes(changes: DataFrame) -> DataFrame:
    """Filter out deletes and deduplicate by ``change_id``. Supports batch and streaming input."""
    return changes.where(~col("is_deleted")).dropDuplicates(["change_id"])


def get_latest_change_per_file(
    changes: DataFrame, payload_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Return the latest change per file. Hot keys are partially aggregated before the shuffle."""
    payload = struct(*CHANGE_ORDER, "is_deleted", *payload_cols)
    latest = max_by(payload, struct(*CHANGE_ORDER)).alias("last")
    return changes.groupBy("file_id").agg(latest).select("file_id", "last.*")


def apply_changes(corpus: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the change feed into the corpus. Upserts must include every corpus column."""
    latest = get_latest_change_per_file(
        changes, [name for name in corpus.columns if name != "file_id"]
    )
    unchanged = corpus.join(latest, "file_id", "left_anti")
    return unchanged.unionByName(
        latest.where(~col("is_deleted")).select(corpus.columns)
    )


def revision_similarity(changes: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return ``(change_id, file_id, cosine)`` comparing each upsert to the version it replaced.

    The corpus is the snapshot from before the feed and supplies the IDF. Upserts that create a
    file or follow a delete have no previous version and are omitted.
    """
    new, old = (
        map_from_entries(term_counts(text)) for text in ("new_text", "old_text")
    )
    paired_counts = map_zip_with(new, old, lambda _, a, b: array(a, b))
    terms = _build_revisions(changes, corpus).select(
        "change_id", "file_id", explode_outer(paired_counts).alias("term", "counts")
    )
    new, old = (col("counts")[side] * col("idf") for side in (0, 1))
    dot = coalesce(F.sum(new * old), lit(0.0))
    return (
        look_up(terms, corpus_idf(corpus), "term", "df", keep_unmatched=True)
        .groupBy("change_id", "file_id")
        .agg(cosine(dot, F.sum(square(new)), F.sum(square(old))).alias("cosine"))
    )


def _build_revisions(changes: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return ``(change_id, file_id, new_text, old_text)`` for each update to an existing file."""
    originals = corpus.join(
        changes.select("file_id").distinct(), "file_id", "left_semi"
    )
    # Corpus rows have a null change timestamp, so they sort before every change.
    history = (
        changes.dropDuplicates(["change_id"])
        .unionByName(
            originals.withColumn("is_deleted", lit(False)), allowMissingColumns=True
        )
        .select("file_id", *CHANGE_ORDER, struct("is_deleted", "text").alias("state"))
    )
    return (
        with_previous(history, "file_id", CHANGE_ORDER, "state")
        .where("NOT state.is_deleted AND NOT previous.is_deleted")
        .selectExpr(
            "change_id",
            "file_id",
            "state.text AS new_text",
            "previous.text AS old_text",
        )
    )
