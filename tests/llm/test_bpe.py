"""Tests for BPE encoding and decoding against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from termfit.errors import InvalidSettingsError
from termfit.llm import queries, tables
from termfit.llm.bpe import Tokenizer, decode, encode

EDGE_CASE_FRAGMENTS = [
    *"'stdm aZé1²!\n\t\0\x1c\x85\xa0 ́中😀",
    "re",
    "ve",
    "ll",
    "<|",
    "<|endoftext|>",
]


def encode_texts(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    chunks = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids for chunk in chunks for ids in chunk.as_lists().to_pylist()]


def reference_encode(library_tokenizer, texts: list) -> list[list[int]]:
    return [
        library_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=8,
    )
)
def test_token_ids_match_reference_for_arbitrary_text(
    tokenizer, library_tokenizer, texts
):
    assert encode_texts(tokenizer, texts) == reference_encode(library_tokenizer, texts)


def test_encodes_words_below_and_above_length_limit(tokenizer, library_tokenizer):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abehnt", k=n)) for n in (191, 192, 193, 50_000)]
    texts += ["a" * 193, " " * 1000 + "x", "中" * 500, "=" * 4097]
    assert encode_texts(tokenizer, texts) == reference_encode(library_tokenizer, texts)


def test_tokens_do_not_merge_across_documents(tokenizer, library_tokenizer):
    texts = ["<|endof", "text|>", "it'", "s ", "", None, "so ", " ", "x"]
    assert encode_texts(tokenizer, texts) == reference_encode(library_tokenizer, texts)


def test_edge_case_rows_round_trip(odd_documents, tokenizer, library_tokenizer):
    ids = encode("text", tokenizer)
    rows = odd_documents.select("text", ids, decode(ids, tokenizer)).collect()
    texts, all_ids, decoded = map(list, zip(*rows))
    assert all_ids == reference_encode(library_tokenizer, texts)
    assert decoded == [text or "" for text in texts]


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(
    frame, tokenizer, library_tokenizer
):
    truncated_ids = library_tokenizer.encode("😀").ids[:1]
    ids_df = frame(
        "ids array<int>",
        [(None,), ([],), ([64, None, -5, 10**6, 50256],), (truncated_ids,)],
    )
    decoded = [text for (text,) in ids_df.select(decode("ids", tokenizer)).collect()]
    assert decoded == [
        "",
        "",
        "a<|endoftext|>",
        library_tokenizer.decode(truncated_ids),
    ]


def test_encode_replaces_invalid_utf8(spark, tokenizer, library_tokenizer):
    text = lit(b"caf\xe9!").cast("string")
    ids = spark.range(1).select(encode(text, tokenizer)).first()[0]
    assert [ids] == reference_encode(library_tokenizer, ["caf�!"])


def test_empty_input(documents, tokenizer):
    assert documents([]).select(encode("text", tokenizer)).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(InvalidSettingsError):
        Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests_query_matches_reference(spark, tiny_dir, library_tokenizer):
    texts = {
        row.doc_id: row.text for row in tables.documents(spark, tiny_dir).collect()
    }
    for doc_id, *actual in queries.token_digests(spark, tiny_dir).collect():
        text = texts.pop(doc_id)
        ids = np.array(reference_encode(library_tokenizer, [text])[0], "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        assert actual == [len(ids), *digests]
    assert not texts
