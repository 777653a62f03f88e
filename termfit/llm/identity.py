"""Assign each document a join key so that computed results can be joined back to its input rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, to_json, when, xxhash64

from termfit.llm.stages import checkpoint_and_measure
from termfit.plans.ordering import top_k


@dataclass(frozen=True)
class KeyedCorpus:
    """A table of documents with their join keys.

    Attributes:
        documents: One row per document, with ``key``, ``doc_id``, ``text`` (never null) and any
            additional identifying fields.
        rows: ``key`` and all input columns, renamed by position to avoid name collisions.
        first_rows: ``rows`` deduplicated to one row per document.
        names: The original input column names.
    """

    documents: DataFrame
    rows: DataFrame
    first_rows: DataFrame
    names: list[str]

    def attach(self, results: DataFrame, output_col: str) -> DataFrame:
        """Left join ``results`` to the input rows on ``key``, as the struct ``output_col``."""
        result = struct(*(name for name in results.columns if name != "key"))
        joined = self.rows.join(
            results.select("key", result.alias("result")), "key", "left"
        )
        cols = (
            (i, name)
            for i, name in enumerate(self.names)
            if name.lower() != output_col.lower()
        )
        passthrough_cols = (F.col(f"c{i}").alias(name) for i, name in cols)
        return joined.select(*passthrough_cols, F.col("result").alias(output_col))

    def without(self, keys: DataFrame) -> DataFrame:
        """Return one input row for each document whose ``key`` is not in ``keys``."""
        return (
            self.first_rows.join(keys, "key", "left_anti").drop("key").toDF(*self.names)
        )


def assign_document_keys(docs: DataFrame, *fields: str) -> KeyedCorpus:
    """Assign join keys. Rows with equal ``doc_id``, ``text`` and ``fields`` are one document.

    The key is ``doc_id`` where that is unique. Rows with a null or duplicate id get a content hash
    instead, so different texts with the same id stay distinct and spread across partitions.
    """
    renamed_df = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    col_by_name = {
        name: F.col(alias) for name, alias in zip(docs.columns, renamed_df.columns)
    }
    doc_id = col_by_name["doc_id"].cast("long")
    key_cols = {
        "doc_id": doc_id,
        "text": coalesce(col_by_name["text"].cast("string"), lit("")),
    }
    key_cols |= {name: col_by_name[name] for name in fields}

    counts = renamed_df.groupBy(doc_id.alias("shared_id")).count()
    ambiguous_ids = checkpoint_and_measure(
        counts.where("count > 1 OR shared_id IS NULL").select("shared_id")
    )
    if ambiguous_ids.n_rows:
        flagged_df = renamed_df.join(
            ambiguous_ids.for_join, doc_id == F.col("shared_id"), "left"
        )
        is_unique = doc_id.isNotNull() & F.col("shared_id").isNull()
        key = when(is_unique, doc_id).otherwise(xxhash64(*key_cols.values()))
        keyed_df = flagged_df.withColumn("key", key)
        rows = keyed_df.drop("shared_id")
        deduped_df = top_k(
            keyed_df.where(~is_unique), [to_json(struct("*"))], 1, by=["key"]
        )
        first_rows = (
            keyed_df.where(is_unique).union(deduped_df.drop("rank")).drop("shared_id")
        )
    else:
        rows = first_rows = renamed_df.withColumn("key", doc_id)
    documents = first_rows.select(
        "key", *(col.alias(name) for name, col in key_cols.items())
    )
    return KeyedCorpus(documents, rows, first_rows, docs.columns)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    return "result_" + "x" * max(map(len, df.columns))
