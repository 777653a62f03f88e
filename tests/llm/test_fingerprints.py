"""Tests that MinHash fingerprints estimate Jaccard similarity for long and very short texts."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from termfit.errors import InvalidSettingsError
from termfit.llm.fingerprints import MinHash
from tests.llm import plain


def estimate_similarities(frame, minhash: MinHash, pairs: list[tuple]) -> np.ndarray:
    fingerprints_df = (
        frame("a string, b string", pairs)
        .select(*map(minhash.fingerprint, "ab"))
        .toDF(*"ab")
    )
    return np.array(
        [row[0] for row in fingerprints_df.select(minhash.likeness("a", "b")).collect()]
    )


@pytest.mark.parametrize("n_words", [8, 40, 1500])
@pytest.mark.parametrize("n_bits", [1, 4, 16])
def test_estimates_are_unbiased(frame, n_words, n_bits):
    texts = [[f"{pair}-{n}" for n in range(2 * n_words)] for pair in range(100)]
    shift = (n_words - 4) // 4
    pairs = [
        (" ".join(words[:n_words]), " ".join(words[shift:][:n_words]))
        for words in texts
    ]
    exact_jaccard = plain.jaccard(*map(plain.shingles, pairs[0]))
    errors = estimate_similarities(frame, MinHash(n_bits=n_bits), pairs) - exact_jaccard
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.07


def test_unrelated_single_shingle_texts_have_low_similarity(frame):
    assert (
        estimate_similarities(
            frame, MinHash(), [(f"a{n}", f"b{n}") for n in range(200)]
        ).max()
        < 0.1
    )


def test_similarity_uses_normalized_shingle_sets(frame):
    equivalent_pairs = [
        (None, ""),
        ("", " \n"),
        ("Ça  va\tbien", "ça va bien "),
        ("x " * 5, "x " * 99),
    ]
    similarities = estimate_similarities(
        frame, MinHash(), [*equivalent_pairs, ("a b", "b a"), ("", "a")]
    )
    assert similarities[:4].tolist() == [1.0] * 4 and similarities[4:].max() < 0.1


def test_long_texts_are_not_truncated(frame):
    prefix, suffix_a, suffix_b = (
        " ".join(f"{part}{n}" for n in range(30_000)) for part in "htx"
    )
    similarities = estimate_similarities(
        frame, MinHash(), [(f"{prefix} {suffix_a}", f"{prefix} {suffix_b}")]
    )
    assert similarities[0] == pytest.approx(1 / 3, abs=0.1)


def test_edge_case_rows_and_empty_input(odd_documents, documents):
    fingerprint_col = MinHash().fingerprint("text")
    rows = odd_documents.select("text", fingerprint_col).collect()
    pairs = {
        (tuple(plain.words(text)), tuple(fingerprint)) for text, fingerprint in rows
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert {len(fingerprint) for _, fingerprint in pairs} == {256 * 4 // 64}
    assert documents([]).select(fingerprint_col).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    spark.range(9).select(MinHash().fingerprint(col("id").cast("string"))).explain()
    assert not any(map(capsys.readouterr().out.count, ("Python", "Arrow", "Exchange")))


@pytest.mark.parametrize(
    "given", [{"n_bins": 100}, {"n_bits": 3}, {"n_bins": 8}, {"n_words": 0}]
)
def test_invalid_settings(given):
    with pytest.raises(InvalidSettingsError):
        MinHash(**given)
