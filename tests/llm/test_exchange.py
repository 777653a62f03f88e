"""Tests that single- and multi-stage shuffles preserve records and keep blocks large."""

import numpy as np
import pytest

from termfit.llm import exchange
from termfit.llm.bloom_lm import train_bloom_model
from termfit.llm.hashing import mix64
from termfit.llm.near_duplicates import group_near_duplicates
from termfit.llm.repeats import remove_repeats
from tests.llm.made_up import SyntheticLanguage

ENTRY = np.dtype([("hash", "<u8"), ("id", "<i8")])
N_ENTRIES = 20_000


def shard_rows(df, n_shards: int):
    def extract_records(batches):
        id_chunks = exchange.buffer_arrays(batch["id"].to_numpy() for batch in batches)
        return (exchange.build_records(ENTRY, mix64(ids), ids) for ids in id_chunks)

    return exchange.shuffle_to_shards(df, extract_records, ENTRY, n_shards).toArrow()


@pytest.mark.parametrize("n_shards", [1, 4, 5, 50])
def test_routes_each_record_to_its_shard_exactly_once(spark, monkeypatch, n_shards):
    monkeypatch.setattr(exchange, "_MAX_FAN_OUT", 4)
    blocks = shard_rows(spark.range(N_ENTRIES, numPartitions=7), n_shards)
    records = exchange.from_blocks(blocks, ENTRY)
    assert sorted(records.values["id"]) == list(range(N_ENTRIES))
    shards = blocks["shard"].to_numpy()[records.rows]
    assert (shards == exchange.shard_of(records.values["hash"], n_shards)).all()


def test_multi_stage_shuffle_reduces_block_count(spark, monkeypatch):
    df = spark.range(N_ENTRIES, numPartitions=32)
    assert len(shard_rows(df, 64)) == 32 * 64
    monkeypatch.setattr(exchange, "_MAX_FAN_OUT", 8)
    assert len(shard_rows(df, 64)) == 8 * 64
    assert len(shard_rows(df.limit(0), 64)) == 0


def scores(docs):
    return train_bloom_model(docs).score(docs)


@pytest.mark.parametrize("operator", [remove_repeats, group_near_duplicates, scores])
def test_multi_stage_shuffle_matches_single_stage(documents, monkeypatch, operator):
    monkeypatch.setattr("termfit.llm.bloom_lm._SHARD_TEXT_BYTES", 2000)
    language = SyntheticLanguage()
    texts = [language.text(100) for _ in range(20)]
    docs = documents([None, *texts, *(language.edited(text, 1) for text in texts[:10])])
    single_stage_rows = sorted(operator(docs).collect())
    monkeypatch.setattr(exchange, "_MAX_FAN_OUT", 3)
    assert sorted(operator(docs).collect()) == single_stage_rows
