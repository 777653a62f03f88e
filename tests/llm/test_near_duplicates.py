"""Tests that the parity-sketch join finds exactly the same groups as an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termfit.llm import queries, tables
from termfit.llm.components import connected_components
from termfit.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    join_similar_texts,
)
from termfit.llm.parity_sketch import JaccardSimilarity, fold_to_bitmaps
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.made_up import SyntheticLanguage

WORD_SETS = st.sets(st.integers(0, 90).map(str))


def assert_exact(
    documents, texts: list, similarity=JaccardSimilarity(), **options
) -> None:
    rows = group_near_duplicates(documents(texts), similarity, **options).collect()
    expected = plain.near_duplicate_components(
        dict(enumerate(texts)), similarity.n_words, similarity.percent
    )
    sizes = Counter(expected.values())
    assert {row.doc_id: tuple(row.group) for row in rows} == {
        n: (
            len(plain.shingles(texts[n], similarity.n_words)),
            component_id,
            sizes[component_id],
            n == component_id,
        )
        for n, component_id in expected.items()
    }


@settings(max_examples=300)
@given(WORD_SETS, WORD_SETS, st.sampled_from([10, 50, 75, 100]))
def test_sketches_bound_symmetric_difference_and_similar_sets_share_signature(
    a, symmetric_diff, threshold_pct
):
    b = a ^ symmetric_diff
    similarity = JaccardSimilarity(1, threshold_pct)
    shingle_sets = similarity.shingle_sets(pa.array([" ".join(a), " ".join(b)]))
    sketches = fold_to_bitmaps(shingle_sets)
    assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= len(symmetric_diff)
    if a and 100 * plain.jaccard(a, b) >= threshold_pct:
        signatures = np.sort(
            similarity.signatures(np.arange(2), shingle_sets), order="hash"
        )
        retained_hashes = [set(), set()]
        for key, band in {(row["key"], row["band"]) for row in signatures}:
            band_signatures = signatures[
                (signatures["key"] == key) & (signatures["band"] == band)
            ]
            retained_hashes[key].update(
                band_signatures["hash"][max(band_signatures["spare"][0], 0) :]
            )
        assert retained_hashes[0] & retained_hashes[1]


def test_handles_threshold_boundary_casing_short_texts_and_whitespace(documents):
    words = [f"w{n}" for n in range(20)]
    texts = [
        " ".join(words[:8]),
        " ".join(words[:7]),
        " ".join(words[9:20]),
        " ".join(words[9:18]),
    ]
    texts += ["a b", "A\t\nB ", "b a", "a\xa0b", "É b", "é b", "a b c d e", "a b c d"]
    assert_exact(documents, texts + ["x " * 5, "x " * 50, "", " ", None])


@pytest.mark.parametrize("cell_bytes", [6000, 2**21])
def test_handles_clusters_transitive_chains_and_shared_passages(
    documents, cell_bytes, monkeypatch
):
    monkeypatch.setattr("termfit.llm.exchange._CROWDED_ENTRIES", 40)
    language = SyntheticLanguage()
    base = language.text(70)
    passage = language.text(60)
    chain = [language.text(250)]
    for _ in range(25):
        chain.append(language.edited(chain[-1], 6) + " " + language.text(2))
    texts = [language.edited(base, n % 4) for n in range(80)] + chain
    texts += [f"{passage} {language.text(4 + n % 25)}" for n in range(60)]
    language.random.shuffle(texts)
    assert_exact(documents, texts, cell_bytes=cell_bytes)


def test_custom_similarity_settings_with_small_vocabulary(documents):
    language = SyntheticLanguage(n_words=12)
    texts = [language.text(language.random.randrange(30)) for _ in range(150)]
    assert_exact(
        documents, texts, JaccardSimilarity(n_words=2, percent=40), cell_bytes=20_000
    )


def test_join_returns_all_similar_pairs_of_distinct_texts(documents):
    language = SyntheticLanguage()
    bases = language.text(60), language.text(90)
    texts = [language.edited(base, 1 + n % 3) for base in bases for n in range(25)]
    edges_df, members_df = join_similar_texts(
        documents(texts + texts[:5]), cell_bytes=6000
    )
    shingle_sets = list(map(plain.shingles, texts))
    pairs = [
        (a, b, plain.jaccard(shingle_sets[a], shingle_sets[b]))
        for a, b in combinations(range(50), 2)
    ]
    assert_rows(edges_df, [pair for pair in pairs if pair[2] >= 0.75])
    assert_rows(members_df, [(n, n % 50) for n in range(55)])


def test_connected_components_on_path_and_star_graphs(frame, any_join):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[200:] * 2),
    ]
    expected = plain.lowest_reachable(nodes, edges)
    actual = connected_components(frame("a bigint, b bigint", edges)).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_edge_case_rows(odd_documents, odd_rows):
    rows = group_near_duplicates(odd_documents, output="near").collect()
    assert all(row.near.n_shingles == len(plain.shingles(row.text)) for row in rows)
    assert Counter(row[:3] for row in rows) == Counter(odd_rows)
    duplicates = [
        (row.doc_id, row.near.component_id) for row in rows if not row.near.is_first
    ]
    assert duplicates == [(None, 6)]
    assert all(row.near.component_id == row.doc_id for row in rows if row.near.is_first)


def test_drop_near_duplicates_keeps_one_row_per_group(odd_documents, odd_rows):
    deduplicated_df = drop_near_duplicates(odd_documents)
    null_id_duplicate = (None, dict(row[:2] for row in odd_rows)[6], "en")
    assert deduplicated_df.columns == odd_documents.columns
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(
        {*odd_rows} - {null_id_duplicate}
    )


def test_empty_input(documents):
    assert group_near_duplicates(documents([])).collect() == []


def test_near_duplicate_groups_query_matches_reference(spark, small_dir):
    texts = {
        row.doc_id: row.text for row in tables.documents(spark, small_dir).collect()
    }
    rows = queries.near_duplicate_groups(spark, small_dir).collect()
    assert {
        row.doc_id: row.component_id for row in rows
    } == plain.near_duplicate_components(texts)
