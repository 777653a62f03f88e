"""Policies for handling invalid input rows."""

import logging
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if

from termfit.errors import EmptyInputError, RejectedInputError
from termfit.plans.checkpoints import measure, new_work_dir
from termfit.sources.filesystem import new_attempt

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RejectPolicy:
    """Quarantine invalid rows, then continue or, if ``strict``, fail the job.

    Attributes:
        folder: The quarantine directory, which gets one Parquet table per input with rejected rows.
            Jobs default to a hidden directory next to their output.
        strict: Fail on the first input that has rejected rows, before any output is written.
    """

    folder: str | None = None
    strict: bool = False

    def beside(self, output_path: str) -> "RejectPolicy":
        """Return a copy whose folder defaults to ``_<name>.rejected`` next to ``output_path``."""
        parent, name = posixpath.split(output_path.rstrip("/"))
        return replace(
            self, folder=self.folder or posixpath.join(parent, f"_{name}.rejected")
        )

    def screen(
        self, parsed: DataFrame, is_valid: Column, description: str
    ) -> DataFrame:
        """Apply the policy and return all rows, materialized so they are parsed only once."""
        materialized = measure(parsed, n_rejected=count_if(~is_valid))
        self._settle(
            materialized.rows,
            is_valid,
            description,
            materialized.totals | {"n_rows": materialized.n_rows},
        )
        return materialized.rows

    @contextmanager
    def in_one_pass(self) -> Iterator["RejectPolicy"]:
        """Yield a policy that skips materialization, for blocks that fully scan each input once.

        Rejected rows are counted during the scan. After the block, only inputs with rejected rows
        are reread to quarantine them. A strict policy validates up front, so it still fails fast.
        """
        observing_policy = _ObservingRejectPolicy(self.folder, self.strict)
        try:
            yield observing_policy
        except EmptyInputError:
            for parsed, is_valid, description, _ in observing_policy.inputs:
                self._settle(parsed, is_valid, description)
            raise
        for parsed, is_valid, description, observation in observing_policy.inputs:
            counts = None
            # The observed metrics are lost if Spark prunes the plan because no row was valid.
            with suppress(Py4JJavaError):
                counts = observation.get
            self._settle(parsed, is_valid, description, counts)

    def _settle(
        self,
        parsed: DataFrame,
        is_valid: Column,
        description: str,
        counts: dict | None = None,
    ) -> None:
        counts = counts or parsed.agg(*_counts(is_valid)).first().asDict()
        if not counts["n_rejected"]:
            return
        spark = parsed.sparkSession
        # observe() blocks predicate pushdown, which would repeat the parsing.
        rejected = parsed.observe(Observation(), count("*")).where(~is_valid)
        with new_attempt(spark, self.folder or new_work_dir(spark, "rejected")) as path:
            rejected.hint("rebalance").write.parquet(path)
        message = f"rejected {counts['n_rejected']} of {counts['n_rows']} {description}; see {path}"
        if self.strict:
            raise RejectedInputError(message)
        logger.warning(message)


@dataclass(frozen=True)
class _ObservingRejectPolicy(RejectPolicy):
    inputs: list = field(default_factory=list)

    def screen(
        self, parsed: DataFrame, is_valid: Column, description: str
    ) -> DataFrame:
        if self.strict:
            self._settle(parsed, is_valid, description)
        observation = Observation()
        self.inputs.append((parsed, is_valid, description, observation))
        return parsed.observe(observation, *_counts(is_valid))


def _counts(is_valid: Column) -> tuple[Column, Column]:
    return count_if(~is_valid).alias("n_rejected"), count("*").alias("n_rows")


DEFAULT_REJECT_POLICY = RejectPolicy()
