"""Smoke tests for the examples in the package README."""

import re
from importlib.resources import files

import pytest

README = files("termfit.llm").joinpath("README.md").read_text(encoding="utf-8")
EXAMPLES = re.findall(r"```python\n(.*?)```", README, re.DOTALL)


@pytest.mark.parametrize("number", range(len(EXAMPLES)))
def test_example_prints_a_table(spark, capsys, number):
    exec(EXAMPLES[number], {"spark": spark})
    assert "+--" in capsys.readouterr().out
