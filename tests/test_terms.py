"""Tests for tokenization, term normalization and term counts."""

import sys
import unicodedata
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from termfit.functions import text
from termfit.operators import terms
from tests import brute_force
from tests.comparison import assert_rows

DOCUMENTS_SCHEMA = "id int, text string"

TOKENIZATION_CASES = {
    "MaNgO": ["mango"],
    "M:a,n+g1o$": ["mango"],
    "don't well-known": ["dont", "wellknown"],
    "Été Straße": ["été", "straße"],
    "中文 x²": ["中文", "x"],
    "e\N{COMBINING ACUTE ACCENT}t": ["et"],
    "ko\N{ZERO WIDTH SPACE}ra": ["kora"],
    "a\xa0b\x1fc\r\nd": ["a", "b", "c", "d"],
    "İz": ["iz"],
    "ΟΔΟΣ οδος": ["οδοσ", "οδος"],
    "\N{DESERET CAPITAL LETTER LONG I}": ["\N{DESERET SMALL LETTER LONG I}"],
    "123 !!": [],
    "": [],
    None: [],
}

# Java and Python support different Unicode versions, but agree on Unicode 3.2 characters.
_UNICODE_3_2_CHAR_STRATEGY = st.characters(codec="utf-8").filter(
    lambda c: unicodedata.ucd_3_2_0.category(c) != "Cn"
)
TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text(_UNICODE_3_2_CHAR_STRATEGY | st.sampled_from("aAb \n-Σ")),
    min_size=20,
)


def test_extracts_normalized_terms(frame):
    documents = frame(DOCUMENTS_SCHEMA, enumerate(TOKENIZATION_CASES))
    assert_rows(
        documents.select("id", text.terms("text")),
        enumerate(TOKENIZATION_CASES.values()),
    )


def test_only_whitespace_separates_tokens(frame):
    characters = [
        chr(code) for code in range(sys.maxunicode) if not 0xD800 <= code <= 0xDFFF
    ]
    all_chars_text = "x".join(characters)
    tokens = frame(DOCUMENTS_SCHEMA, [(0, all_chars_text)]).select(text.tokens("text"))
    assert_rows(tokens, [(all_chars_text.split(),)])


@given(TEXT_LIST_STRATEGY)
def test_terms_and_counts_match_brute_force(frame, texts):
    documents = frame(DOCUMENTS_SCHEMA, enumerate(texts))
    expected = dict(enumerate(map(brute_force.terms, texts)))
    occurrences = [
        (i, *entry)
        for i, doc_terms in expected.items()
        for entry in enumerate(doc_terms)
    ]
    counts = [
        (i, *entry)
        for i, doc_terms in expected.items()
        for entry in Counter(doc_terms).items()
    ]
    assert_rows(terms.tokenize(documents, "id"), occurrences)
    assert_rows(terms.term_frequency_by_doc(documents, "id"), counts)
    assert_rows(
        terms.term_frequency(documents), Counter(row[2] for row in occurrences).items()
    )
    assert_rows(
        terms.document_frequency(documents), Counter(row[1] for row in counts).items()
    )


@given(TEXT_LIST_STRATEGY)
def test_term_normalization_is_idempotent(frame, texts):
    normalized = terms.normalize_terms(frame(DOCUMENTS_SCHEMA, enumerate(texts)))
    assert_rows(normalized.where(text.normalize_term("term") != normalized["term"]), [])


def test_term_frequency_does_not_truncate_long_texts(frame):
    documents = frame(DOCUMENTS_SCHEMA, [(1, "again and " * 100_000 + "end")])
    expected = [(1, "again", 100_000), (1, "and", 100_000), (1, "end", 1)]
    assert_rows(terms.term_frequency_by_doc(documents, "id"), expected)


def test_corpus_size_includes_documents_without_terms(frame):
    documents = frame(DOCUMENTS_SCHEMA, enumerate(["a b a", None, "", "42"]))
    assert_rows(terms.corpus_size(documents), [(4, 3, 3, 2)])
    assert_rows(terms.corpus_size(documents.limit(0)), [(0, 0, 0, 0)])
