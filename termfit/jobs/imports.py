"""Convert text formats to typed Parquet tables so downstream jobs do not have to reparse them.

Both jobs take raw lines in a ``line_text`` column, as returned by the ``termfit.sources`` readers,
and preserve any other columns.
"""

from pyspark.sql import DataFrame

from termfit.sources.examples import (
    infer_width_from_lines,
    is_ok,
    parse_example_lines_with_policy,
)
from termfit.sources.filesystem import require_absent, save_table
from termfit.sources.rejects import DEFAULT_REJECT_POLICY, RejectPolicy
from termfit.sources.scores import parse_score_lines_with_policy


def import_scores(
    lines: DataFrame, output: str, rejects: RejectPolicy = DEFAULT_REJECT_POLICY
) -> DataFrame:
    """Save each well-formed line's ``term`` and ``score``. Return all lines with ``is_valid``."""
    require_absent(lines.sparkSession, output)
    parsed_df = parse_score_lines_with_policy(lines, rejects.beside(output)).drop(
        "line_text"
    )
    save_table(parsed_df.where("is_valid").drop("is_valid"), output)
    return parsed_df


def import_examples(
    lines: DataFrame,
    output: str,
    rejects: RejectPolicy = DEFAULT_REJECT_POLICY,
    width: int | None = None,
) -> DataFrame:
    """Save each valid line's ``features`` and ``label``. Return all lines with ``status``.

    Valid lines have ``width`` features, which defaults to the most common feature count.
    """
    require_absent(lines.sparkSession, output)
    width = width or infer_width_from_lines(lines)
    parsed_df = parse_example_lines_with_policy(
        lines, width, rejects.beside(output)
    ).drop("line_text")
    save_table(parsed_df.where(is_ok()).drop("status"), output)
    return parsed_df
