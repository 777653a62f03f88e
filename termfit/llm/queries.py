"""Queries that run each operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from termfit.llm import tables
from termfit.llm.bloom_lm import train_bloom_model
from termfit.llm.bpe import Tokenizer, round_trip
from termfit.llm.html_extraction import extract_main_text
from termfit.llm.near_duplicates import group_near_duplicates
from termfit.llm.packing import pack_documents
from termfit.llm.quality_classifier import classify_quality
from termfit.llm.quality_rules import apply_quality_rules
from termfit.llm.repeats import remove_repeats
from termfit.llm.secret_examples import generate_synthetic_findings
from termfit.llm.secret_scan import scan_secrets, train_secret_forest


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = tables.documents(spark, data_dir)
    tokenized_df = docs.select("doc_id", round_trip("text", Tokenizer()).alias("bpe"))
    return tokenized_df.select(
        "doc_id",
        (octet_length("bpe.ids") / 4).cast("long").alias("n_tokens"),
        sha2("bpe.ids", 256).alias("ids_sha256"),
        sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces_df = pack_documents(tables.load(spark, data_dir, "documents"), Tokenizer())
    crc = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed repeats (100+ bytes) and a digest of its remaining bytes."""
    return remove_repeats(tables.documents(spark, data_dir)).select(
        "doc_id",
        "dedup.n_bytes",
        "dedup.n_removed",
        size("dedup.spans").cast("long").alias("n_spans"),
        sha2("dedup.kept", 256).alias("kept_sha256"),
        "dedup.spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking texts that share 75% of their 5-word shingles."""
    return group_near_duplicates(tables.documents(spark, data_dir)).select(
        "doc_id", "group.*"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the corpus.

    A document is held out if the CRC-32 of its id is divisible by 10, or if its id is null.
    """
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    docs = tables.documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_bloom_model(docs.where("NOT held_out"))
    train_tokens = lit(model.smoothing.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "lm.n_tokens",
        "lm.n_known",
        train_tokens,
        "lm.base_score",
        "lm.score",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's histograms and ``kept`` flag."""
    return apply_quality_rules(tables.documents(spark, data_dir)).select(
        "doc_id", "rules.*"
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``kept`` flag and perplexity under a model of trusted documents."""
    docs = tables.documents(spark, data_dir)
    trusted_ids = tables.read_trusted_ids(spark, data_dir)
    return classify_quality(docs, trusted_ids).select("doc_id", "lang", "quality.*")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate secrets, random forest predictions and redacted text."""
    scan = scan_secrets(
        "text", "source", train_secret_forest(generate_synthetic_findings(spark))
    )
    scanned_df = tables.documents(spark, data_dir).select("doc_id", scan.alias("scan"))
    return scanned_df.select(
        "doc_id",
        size("scan.findings").alias("n_candidates"),
        size(F.filter("scan.findings", lambda finding: finding.is_secret)).alias(
            "n_secrets"
        ),
        "scan.*",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length and the path of its container element."""
    texts_df = extract_main_text(tables.read_pages(spark, data_dir))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "path")
