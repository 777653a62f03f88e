"""Resumable pipeline that computes per-document keywords or document similarities for a corpus.

::

    tf --> idf --> tfidf --> top
                         \\-> sim

Each stage writes a Parquet table to the work directory. Only the first tokenizes the text; the
others read the saved output of upstream stages. A rerun reuses completed stages and ignores partial
output from failed runs. Each stage records a corpus fingerprint and its own settings, and its
output is rejected as stale if either has changed.
"""

import json
import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from termfit.errors import InvalidSettingsError
from termfit.operators.similarity import compare_pairs
from termfit.operators.terms import term_frequency_by_doc
from termfit.operators.tfidf import apply_idf, compute_idf, top_terms
from termfit.plans.checkpoints import measure_stored
from termfit.plans.ordering import DEFAULT_TOP_K
from termfit.sources.filesystem import (
    find_completed_attempt,
    new_attempt,
    read_small_file,
    save_table,
    write_small_file,
)

logger = logging.getLogger(__name__)

_INPUTS_FILE = "_inputs.json"

MODES = {
    "tf": ("tf",),
    "idf": ("idf",),
    "tfidf": ("tfidf",),
    "top": ("top",),
    "sim": ("sim",),
    "keywords": ("tf", "idf", "tfidf", "top"),
    "similarity": ("tf", "idf", "tfidf", "sim"),
}


class CorpusPipeline:
    """Staged TF-IDF pipeline. A work directory is tied to one corpus, ``k`` and list of pairs.

    Args:
        documents: The corpus.
        key: The column that identifies a document.
        folder: The work directory.
        k: The number of keywords per document.
        pairs: Two columns of document keys, for the ``sim`` stage.
    """

    def __init__(
        self,
        documents: DataFrame,
        key: str,
        folder: str,
        k: int = DEFAULT_TOP_K,
        pairs: DataFrame | None = None,
    ):
        self._documents = documents
        self._key = key
        self._folder = folder
        self._k, self._pairs = k, pairs
        self._spark = documents.sparkSession
        self._outputs: dict[str, DataFrame] = {}

    def run(self, mode: str) -> DataFrame:
        """Run one stage or a full pipeline, and return the last stage's saved table."""
        if mode not in MODES:
            raise InvalidSettingsError(
                f"unknown mode {mode!r}; choose from {', '.join(MODES)}"
            )
        builders = {
            "tf": self._tf,
            "idf": self._idf,
            "tfidf": self._tfidf,
            "top": self._top,
            "sim": self._sim,
        }
        for stage in MODES[mode]:
            if find_completed_attempt(self._spark, f"{self._folder}/{stage}"):
                self.output(stage)
                logger.info("stage %s is finished already", stage)
                continue
            with new_attempt(self._spark, f"{self._folder}/{stage}") as path:
                self._outputs[stage] = save_table(builders[stage](), path)
                inputs_json = json.dumps(self._inputs(stage))
                write_small_file(self._spark, f"{path}/{_INPUTS_FILE}", inputs_json)
            logger.info("stage %s is saved in %s", stage, path)
        return self.output(MODES[mode][-1])

    def output(self, stage: str) -> DataFrame:
        """Return the saved table of a completed stage."""
        if stage not in self._outputs:
            path = find_completed_attempt(self._spark, f"{self._folder}/{stage}")
            if path is None:
                raise InvalidSettingsError(
                    f"stage {stage} has not been run in {self._folder}"
                )
            saved_inputs = json.loads(
                read_small_file(self._spark, f"{path}/{_INPUTS_FILE}")
            )
            for name, value in self._inputs(stage).items():
                if saved_inputs[name] != value:
                    raise InvalidSettingsError(
                        f"{path} is stale: its {name} was different"
                    )
            self._outputs[stage] = self._spark.read.parquet(path)
        return self._outputs[stage]

    def _inputs(self, stage: str) -> dict:
        inputs = {"corpus": self._corpus_digest}
        if stage == "top":
            inputs["k"] = self._k
        if stage == "sim" and self._pairs is not None:
            inputs["list of pairs"] = _table_fingerprint(self._pairs.dropna())
        return inputs

    @cached_property
    def _corpus_digest(self) -> dict:
        return _table_fingerprint(self._documents.select(self._key, "text"))

    def _tf(self) -> DataFrame:
        return term_frequency_by_doc(self._documents, self._key)

    def _idf(self) -> DataFrame:
        doc_freqs = self.output("tf").groupBy("term").agg(count("*").alias("df"))
        return doc_freqs.withColumn(
            "idf", compute_idf(self._corpus_digest["n_rows"], col("df"))
        )

    def _tfidf(self) -> DataFrame:
        scores = apply_idf(
            self.output("tf"), measure_stored(self.output("idf")), own_corpus=True
        )
        return scores.select(self._key, "term", "score")

    def _top(self) -> DataFrame:
        return top_terms(self.output("tfidf"), [self._key], self._k)

    def _sim(self) -> DataFrame:
        if self._pairs is None:
            raise InvalidSettingsError(
                "the sim stage needs pairs of documents to compare"
            )
        similarities = compare_pairs(self.output("tfidf"), self._key, self._pairs)
        return similarities.select(*self._pairs.columns, "cosine")


def _table_fingerprint(df: DataFrame) -> dict:
    """Compute a table fingerprint that is independent of row order and partitioning."""
    n_rows, hash_sum = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(20)"))
    ).first()
    return {"columns": df.columns, "n_rows": n_rows, "hash_sum": str(hash_sum)}
