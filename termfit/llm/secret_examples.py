"""Synthetic training data for teams that have no labelled findings of their own yet.

Every value is randomly generated to resemble a credential or a false positive. None is real.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    get,
    lit,
    pmod,
    sequence,
    size,
    substring_index,
    transform,
    xxhash64,
)

from termfit.llm.expressions import constant
from termfit.llm.secret_features import DICTIONARY

_VALUE_SPEC_SCHEMA = "struct<prefix: string, parts: array<string>, fewest: int, most: int, joiner: string>"
_CATEGORY_SCHEMA = f"is_secret: boolean, shapes: array<{_VALUE_SPEC_SCHEMA}>, lines: array<string>, paths: array<string>"


def _make_value_spec(
    parts, min_parts: int, max_parts: int, prefix: str = "", joiner: str = ""
) -> dict:
    return {
        "prefix": prefix,
        "parts": [*parts],
        "fewest": min_parts,
        "most": max_parts,
        "joiner": joiner,
    }


_BASE62 = string.ascii_letters + string.digits
_SYLLABLES = [
    c + v + end for c in "bdhlmnrstw" for v in "aeiou" for end in ("", "n", "th")
]

_HEX_SPECS = [
    _make_value_spec("0123456789abcdef", 16, 64),
    _make_value_spec("0123456789ABCDEF", 32, 40),
]
_RANDOM_TOKEN_SPECS = [
    _make_value_spec(_BASE62, 24, 48),
    _make_value_spec(_BASE62 + "+/", 40, 88),
    _make_value_spec(_BASE62 + "-_", 24, 64),
]
_VENDOR_TOKEN_SPECS = [
    _make_value_spec(string.ascii_uppercase + "234567", 16, 16, "AKIA"),
    _make_value_spec(_BASE62 + "-_", 35, 35, "AIza"),
    _make_value_spec(_BASE62, 36, 36, "ghp_"),
    _make_value_spec(_BASE62, 20, 48, "sk-"),
    _make_value_spec(_BASE62 + "-", 40, 50, "xoxb-"),
    _make_value_spec(_BASE62 + "-_.", 60, 200, "eyJ"),
    _make_value_spec(_BASE62 + "+/\n", 100, 400, "-----BEGIN PRIVATE KEY-----\n"),
]
_PASSWORD_SPECS = [
    _make_value_spec(_BASE62 + "!#$%*", 8, 20),
    _make_value_spec([*_SYLLABLES[::9], *"0123456789!"], 6, 9),
]
_UUID_SPECS = [
    _make_value_spec([f"{n * 40503 % 65536:04x}" for n in range(64)], 6, 8, joiner="-")
]
_NUMBER_SPECS = [
    _make_value_spec(string.digits, 16, 24),
    _make_value_spec(string.digits + "-", 16, 30),
]
_PLACEHOLDER_SPECS = [
    *(_make_value_spec(filler, 8, 40) for filler in "xX*0"),
    _make_value_spec(DICTIONARY, 2, 3, "your_", "_"),
    _make_value_spec(map(str.upper, DICTIONARY), 2, 3, "$", "_"),
]
_NAME_SPECS = [
    *(_make_value_spec(DICTIONARY, 2, 6, joiner=joiner) for joiner in "_-/."),
    *(_make_value_spec(_SYLLABLES, 4, 12, joiner=joiner) for joiner in ("", "-")),
    _make_value_spec(map(str.title, DICTIONARY), 3, 6),
    _make_value_spec([*_SYLLABLES, *map(str.title, _SYLLABLES[::4])], 6, 12),
    _make_value_spec(
        [*DICTIONARY[::4], "2019", "2024", "07", "v2", "x64"], 3, 7, joiner="/"
    ),
]

# Line templates. The braces mark the position of the value.
_PROSE_LINES = [
    "{}",
    "as we saw in {} and later",
    "see {}.",
    "und dann {} wieder",
    "(about {}),",
]
_KEY_LINES = [
    *('api_key = "{}"', 'token = "{}"', "export SECRET={}", '"client_secret": "{}",'),
    *(
        "Authorization: Bearer {}",
        "ask for ?access_token={}&page=2",
        "my key is {} so use it",
    ),
]
_PASSWORD_LINES = [
    'password = "{}"',
    "passwd: {}",
    "PWD={};",
    "postgres://app:{}@db/main",
]
_DIGEST_LINES = [
    *(
        'sha256 = "{}"',
        "commit {} fixes it",
        "MD5: {}",
        '"checksum": "{}"',
        "request_id={}",
    ),
    *('integrity="{}"', "data:image/png;base64,{}", 'ETag: "{}"', "uuid: {}"),
]
_SETTING_LINES = ['name = "{}"', '<a href="{}">', '"type": "{}",', "mailto:{}@mail.org"]
_DUMMY_LINES = [
    'example: api_key = "{}"',
    'token = "{}" # dummy',
    "a fake password: {}",
]

_PATHS = [
    "",
    "crawl/2024",
    "src/main.py",
    "forum/post/81",
    ".env",
    "deploy/config.yaml",
]
_BENIGN_PATHS = [
    "tests/test_login.py",
    "fixtures/users.json",
    "package-lock.json",
    "go.sum",
]

# Finding categories, as (label, value specs, line templates, paths).
_CATEGORIES = [
    (
        True,
        _VENDOR_TOKEN_SPECS,
        _PROSE_LINES + _KEY_LINES + _SETTING_LINES,
        _PATHS + _BENIGN_PATHS,
    ),
    (True, _HEX_SPECS + _UUID_SPECS, _KEY_LINES, _PATHS),
    (True, _HEX_SPECS + _RANDOM_TOKEN_SPECS, _KEY_LINES + _PASSWORD_LINES, _PATHS),
    (True, _RANDOM_TOKEN_SPECS, _PROSE_LINES + _KEY_LINES, _PATHS),
    (True, _PASSWORD_SPECS, _PASSWORD_LINES, _PATHS),
    (
        False,
        _HEX_SPECS + _UUID_SPECS + _RANDOM_TOKEN_SPECS,
        _DIGEST_LINES,
        _PATHS + _BENIGN_PATHS,
    ),
    (
        False,
        _HEX_SPECS + _UUID_SPECS + _NUMBER_SPECS,
        _PROSE_LINES + _SETTING_LINES,
        _PATHS,
    ),
    (
        False,
        _NAME_SPECS,
        _PROSE_LINES + _SETTING_LINES + _KEY_LINES,
        _PATHS + _BENIGN_PATHS,
    ),
    (False, _PLACEHOLDER_SPECS, _KEY_LINES + _PASSWORD_LINES + _PROSE_LINES, _PATHS),
    (False, _HEX_SPECS + _RANDOM_TOKEN_SPECS + _PASSWORD_SPECS, _DUMMY_LINES, _PATHS),
    (
        False,
        _HEX_SPECS + _RANDOM_TOKEN_SPECS + _PASSWORD_SPECS,
        _KEY_LINES + _PASSWORD_LINES + _PROSE_LINES,
        _BENIGN_PATHS,
    ),
]


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""

    def random_index(n_choices: Column, *salt: Column | int) -> Column:
        return pmod(xxhash64(lit(seed), "id", *map(lit, salt)), n_choices).cast("int")

    def random_choice(choices: Column, *salt: Column | int) -> Column:
        return get(choices, random_index(size(choices), *salt))

    categories = [
        dict(zip(("is_secret", "shapes", "lines", "paths"), category))
        for category in _CATEGORIES
    ]
    category = col("kind")
    spec = col("shape")
    template = col("line")
    n_parts = spec.fewest + random_index(spec.most - spec.fewest + 1, 4)
    parts = transform(
        sequence(lit(1), n_parts), lambda i: random_choice(spec.parts, 5, i)
    )
    value = concat(spec.prefix, call_function("array_join", parts, spec.joiner))
    return (
        spark.range(n_findings)
        .withColumn(
            "kind",
            random_choice(
                constant(categories, f"array<struct<{_CATEGORY_SCHEMA}>>"), 0
            ),
        )
        .withColumns(
            {
                "shape": random_choice(category.shapes, 1),
                "line": random_choice(category.lines, 2),
            }
        )
        .select(
            value.alias("value"),
            substring_index(template, "{}", 1).alias("before"),
            substring_index(template, "{}", -1).alias("after"),
            random_choice(category.paths, 3).alias("path"),
            category.is_secret.alias("is_secret"),
        )
    )
