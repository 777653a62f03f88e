"""Transform raw documents into packed training sequences in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All
but the last preserve the input columns, including any extra ones. Null text is treated as empty
and remains null, and empty input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from termfit.llm import tables
from termfit.llm.bpe import Tokenizer
from termfit.llm.identity import unused_column_name
from termfit.llm.near_duplicates import drop_near_duplicates
from termfit.llm.packing import pack_documents
from termfit.llm.quality_classifier import classify_quality
from termfit.llm.repeats import remove_repeats
from termfit.llm.secret_examples import generate_synthetic_findings
from termfit.llm.secret_scan import scan_secrets, train_secret_forest
from termfit.plans.checkpoints import new_work_dir
from termfit.session import build_session
from termfit.sources.filesystem import save_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by a quality classifier trained on trusted documents."""
    quality_col = unused_column_name(docs)
    scored_df = classify_quality(
        docs, tables.read_trusted_ids(spark, sf_dir), output=quality_col
    )
    return scored_df.where(col(quality_col).kept).drop(quality_col)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence. Drop documents this leaves empty."""
    temp_col = unused_column_name(docs)
    dedup = col(temp_col)
    df = remove_repeats(docs, output=temp_col).where(
        (dedup.n_removed == 0) | (dedup.text != "")
    )
    return _with_updated_text(df, dedup.text).drop(temp_col)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. No rows are dropped."""
    temp_col = unused_column_name(docs)
    scan = scan_secrets(
        "text", "source", train_secret_forest(generate_synthetic_findings(spark))
    )
    return _with_updated_text(docs.withColumn(temp_col, scan.text), col(temp_col)).drop(
        temp_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in the packed sequences."""
    return pack_documents(docs, Tokenizer()).withColumn("ids_crc32", crc32("ids"))


def _with_updated_text(docs: DataFrame, text: Column) -> DataFrame:
    """Update ``text`` and ``n_chars`` for rows whose text changed."""
    is_changed = col("text") != text
    values = {"text": text, "n_chars": length(text)}
    updates = {
        name: when(is_changed, values[name]).otherwise(col(name)) for name in values
    }
    return docs.withColumns(updates)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet under ``output_dir`` and read back by the next stage.
    ``output_dir`` defaults to a new directory under the shared checkpoint directory.
    """
    work_dir = output_dir or new_work_dir(spark, "corpus")
    docs = tables.load(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = save_table(stage(spark, docs, sf_dir), f"{work_dir}/{number}-{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables, arguments.output)
