"""Check that the README examples run and that every query and stream is documented."""

import re
from pathlib import Path

import pytest

from termfit.jobs.streams import STREAMS
from termfit.queries.catalog import QUERIES

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
EXAMPLES = re.findall(r"```python\n(.*?)```", README, re.DOTALL)


@pytest.mark.parametrize("number", range(len(EXAMPLES)))
def test_example_prints_table(spark, capsys, number):
    exec(EXAMPLES[number], {"spark": spark})
    assert "+--" in capsys.readouterr().out


def test_every_query_and_stream_is_documented():
    assert [name for name in (*QUERIES, *STREAMS) if f"`{name}`" not in README] == []
