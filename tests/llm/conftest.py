"""Shared table and tokenizer fixtures for the corpus operator tests."""

import os
from collections.abc import Callable

import pytest
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from termfit.llm.bpe import DEFAULT_TOKENIZER, Tokenizer
from termfit.llm.tables import SCHEMAS
from tests.llm.made_up import SyntheticLanguage

# Column names that collide with the operators' internal columns or need quoting.
CLASHING_NAMES = (
    "key c0 result rank count group node root offset spans digest x.y `z`".split()
)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return tokenizers.Tokenizer.from_file(path)


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[list], DataFrame]:
    """Return a DataFrame factory taking texts (numbered from 0) or ``(doc_id, text[, lang])``."""

    def make_row(doc_id, text, lang="en") -> tuple:
        return doc_id, text, lang, lang and "web", None if text is None else len(text)

    def make_documents(rows: list) -> DataFrame:
        records = (
            item if isinstance(item, tuple) else (n, item)
            for n, item in enumerate(rows)
        )
        return frame(
            SCHEMAS["documents"], [make_row(*item) for item in records]
        ).repartition(3)

    return make_documents


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge cases: nulls in every column, empty and long texts, duplicate ids and rows."""
    generate_text = SyntheticLanguage(seed=99).text
    duplicate_row_text = generate_text(60)
    shared_text = generate_text(60)
    return [
        (1, None, "en"),
        (2, "", "en"),
        (3, " \t\n", None),
        (4, duplicate_row_text, "en"),
        (4, duplicate_row_text, "en"),
        (5, generate_text(60), "en"),
        (5, generate_text(60), "en"),
        (6, shared_text, None),
        (None, shared_text, "en"),
        (None, generate_text(60), "en"),
        (None, None, None),
        (7, generate_text(60_000), "en"),
        (-(2**63), "x" * 5000, "en"),
        (2**63 - 1, "\0 😀 İß", "en"),
    ]


@pytest.fixture(scope="session")
def odd_documents(documents, odd_rows) -> DataFrame:
    """Return the edge-case documents plus ``CLASHING_NAMES`` columns, each holding its own name."""
    return documents(odd_rows).select(
        "*", *(lit(name).alias(name) for name in CLASHING_NAMES)
    )
