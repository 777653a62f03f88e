"""Tests for physical plan properties that affect query performance at scale."""

import pytest

from termfit.operators import terms, tfidf
from termfit.queries import evaluation, score_files, text
from termfit.sources.tables import load_table
from tests.comparison import get_physical_plan


@pytest.fixture
def documents(spark, tiny_dir):
    return load_table(spark, tiny_dir, "documents")


@pytest.mark.parametrize(
    "operator", [terms.tokenize, terms.distinct_terms, terms.term_frequency_by_doc]
)
def test_per_document_operators_do_not_shuffle(documents, operator):
    assert "Exchange" not in get_physical_plan(operator(documents, "doc_id"))


def test_tfidf_with_small_vocabulary_does_not_shuffle_postings(documents):
    assert "hashpartitioning" not in get_physical_plan(
        tfidf.document_tfidf(documents, "doc_id")
    )


def test_text_is_tokenized_once_per_pass(documents):
    assert (
        get_physical_plan(terms.term_frequency_by_doc(documents, "doc_id")).count(
            "regexp_replace("
        )
        == 1
    )


def test_keyword_ranking_does_not_retokenize(spark, tiny_dir, any_join):
    assert "regexp_replace(" not in get_physical_plan(
        text.top_terms_by_doc(spark, tiny_dir)
    )


def test_counts_are_partially_aggregated_before_shuffle(documents):
    plan = get_physical_plan(terms.term_frequency(documents))
    assert plan.index("partial_count") < plan.index("hashpartitioning")


def test_global_top_k_avoids_full_sort(documents):
    plan = get_physical_plan(
        tfidf.top_terms(terms.term_frequency(documents), score="tf")
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_per_group_top_k_applies_limit_before_shuffle(documents):
    plan = get_physical_plan(tfidf.top_documents_per_term(documents, "doc_id"))
    assert plan.index("row_number(), 20, Partial") < plan.index("hashpartitioning")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(evaluation.model_ranking_by_site(spark, tiny_dir))
    assert "EqualTo(data_split,test)" in plan and "observed_at" not in plan


@pytest.mark.parametrize(
    "query",
    [
        text.top_terms_by_doc,
        score_files.sparse_dot,
        evaluation.validate_example_files,
        evaluation.row_gradient,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    for node in (
        "EvalPython",
        "InArrow",
        "InPandas",
        "CartesianProduct",
        "NestedLoopJoin",
    ):
        assert node not in plan
