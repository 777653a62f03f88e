"""Small tables of edge-case rows. All data, including the malformed records, is synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termfit.sources.tables import SCHEMAS

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

_WORDS = [
    a + b
    for a in ("ko", "mi", "tra", "vel", "su", "pa")
    for b in ("r", "na", "sko", "lim")
]

_EDGE_CASE_TEXTS = [
    None,
    "",
    "123 !! --",
    BOM,
    f"{BOM}Kor\r\nmina\rtrar\n\n{BOM}sur\n",
    "ΟΔΟΣ οδος İz Straße été e\N{COMBINING ACUTE ACCENT}te 中文 x² 𐐀𐐨 kor",
    "kor\xa0mina\x1ctrar\x85sur\N{LINE SEPARATOR}par\x0cvelr ko\N{ZERO WIDTH SPACE}r",
    "don't well-known Ko-R7 " + "z" * 5000,
    "lonely",
]

_EDGE_CASE_SCORE_LINES = [
    " ( 'kor' ,\t2L ) ",
    "(u'kor', 5000000000L)",
    "(u'Kor', -0.0)",
    "(u'', +2.)",
    "(u' a, b) ', .5E+1)",
    r"(u'\xE9t\xe9', 1e-05)",
    "(u'été', 2)",
    r"(u'\U00010428\U0000feff\x27', -3)",
    "(u'two\nlines', 1)",
    f"{BOM}(u'kor', 1)",
    "(u'kor', 1)\n",
    "",
    "(u'kor', 1",
    "(u'kor', 1)(u'mina', 2)",
    "(u'kor', nan)",
    "(u'kor', 1e999)",
    "(u'kor', 1.5L)",
    "(u'kor', '1')",
    "(u'kor', 1+1)",
    "(u'kor', 1, 2)",
    "(u 'kor', 1)",
    r"(u'\x4', 1)",
    r"(u'\U0000d800', 1)",
    r"(u'\U00110000', 1)",
    r"(u'\\x41', 1)",
]

_EDGE_CASE_CSV_LINES = [
    "x,z,y",
    "",
    "1,2,",
    "1,nan,2",
    "1,1e999,2",
    "1,1.5f,2",
    "1,1_0,2",
    '1,"2",3',
    "1;2;3",
    "7",
    "1,2",
    "1,2,3,4",
    " +1. ,\t-.5,2E0\r",
    f"{BOM}1,2,3",
]


def rows() -> dict[str, list[tuple]]:
    """Return rows by table name. A third of each large table has one key or duplicates one row."""
    rng = random.Random(7)
    return {
        **_make_text_tables(rng),
        **_make_score_tables(rng),
        **_make_regression_tables(rng),
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_arrow_table(ddl: str, table_rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
    return pa.Table.from_pylist(records, schema)


def _make_text_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_text() -> str:
        return " ".join(rng.choices(rng.sample(_WORDS, 6), k=rng.randint(1, 30)))

    template = " ".join(_WORDS[:9] * 4)
    near_duplicates = [f"{template} own{letter}" for letter in "abc"]
    texts = [
        *_EDGE_CASE_TEXTS,
        " ".join(_WORDS),
        *near_duplicates,
        *(make_text() for _ in range(35)),
    ]
    texts += [make_text()] * 24
    folders = [
        None,
        "",
        "News",
        "news",
        "a/b c+d%20*.bundle",
        "é" * 90,
        "hot",
        "hot",
        "hot",
    ]
    start = datetime(2025, 6, 30, 22)
    files = [
        (
            i - 3,
            f"f{i}",
            rng.choice(folders) if i > 2 else "wordless",
            text,
            start - timedelta(i),
        )
        for i, text in enumerate(texts)
    ]

    changes = []
    for change_id in range(60):
        file_id = rng.choice([20, rng.randint(-3, 30), rng.randint(100, 105)])
        changed_at = start + timedelta(hours=6 * rng.randint(0, 12))
        state = (
            rng.random() < 0.25,
            rng.choice(folders),
            rng.choice([*texts[:40], "unheard of"]),
        )
        changes.append(
            (change_id, file_id, *state, changed_at, start + timedelta(4, change_id))
        )

    ids = [file[0] for file in files] + [None, 999]
    pairs = [
        (rng.choice(ids), rng.choice([20, *rng.sample(ids, 2)])) for _ in range(90)
    ]
    rated_ids = [21, *ids[:-2], 999]
    ratings = [-2.0, -0.5, 1.0, 2.0, None, math.nan]
    return {
        "documents": [(file[0], file[3]) for file in files],
        "corpus_files": files,
        "corpus_changes": changes + changes[::7],
        "file_pairs": [
            *pairs,
            *pairs[:5],
            (20, 20),
            (20, 21),
            (21, 20),
            (None, None),
            (999, 20),
        ],
        "file_ratings": [
            (rng.choice(rated_ids), rng.choice(ratings), start) for _ in ids * 2
        ],
        "search_texts": list(
            enumerate([*_EDGE_CASE_TEXTS, "kor unheard", "kor unheard", template])
        ),
    }


def _make_score_tables(rng: random.Random) -> dict[str, list[tuple]]:
    kind_by_path = {
        "idf": "idf",
        "tf/a": "tf",
        "tf/b\té": "tf",
        "": "tf",
        "tfidf/hot": "tfidf",
    }
    lines = [
        (path, kind, text)
        for path, kind in kind_by_path.items()
        for text in _EDGE_CASE_SCORE_LINES
    ]
    for path in [*kind_by_path, "tfidf/hot", "tfidf/hot"]:
        lines += [
            (path, kind_by_path[path], f"(u'{w}', {rng.randint(-1, 4)})")
            for w in _WORDS
        ]
    lines += [
        ("zeros", "tf", "(u'kor', 0)"),
        ("broken", "tf", "junk"),
        ("apart", "tf", "('q', 1)"),
    ]
    paths = [*kind_by_path, "zeros", "broken", "apart", "unknown"]
    pairs = [(a, b) for a in paths for b in [*paths, None]]
    return {
        "score_lines": [(i, *line) for i, line in enumerate(lines)],
        "score_pairs": pairs + pairs[:9],
    }


def _make_regression_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_examples(n_features: int, n_valid: int) -> list[tuple]:
        vectors = [
            [1.0, *(rng.gauss(0.2, 1) for _ in range(n_features - 2)), 0.0]
            for _ in range(n_valid)
        ]
        valid_rows = [(x, 2 + x[1] - 0.5 * x[2] + rng.gauss(0, 0.3)) for x in vectors]
        x = vectors[0]
        invalid_vectors = [None, [], x[1:], [*x, 1.0]]
        invalid_vectors += [
            [*x[1:], value] for value in (None, math.nan, math.inf, -math.inf)
        ]
        return [
            *valid_rows,
            *((v, 1.0) for v in invalid_vectors),
            (x, None),
            (x, math.nan),
            (x, math.inf),
        ]

    def make_beta_csv(n_features: int) -> str:
        return ",".join(repr(rng.gauss(0, 0.5)) for _ in range(n_features))

    timestamps = [
        None,
        datetime(2025, 1, 31, 23, 59),
        datetime(2025, 2, 1),
        datetime(2025, 5, 9, 13),
    ]
    examples = [
        (i - 9, rng.choice([1, 1, 2, i, None]), split, x, y, rng.choice(timestamps))
        for i, (x, y) in enumerate(make_examples(50, 330))
        for split in rng.choices(["train", "test", "spare"], [15, 4, 1])
    ]
    duplicate_beta = make_beta_csv(50)
    beta_texts = [
        duplicate_beta,
        duplicate_beta,
        ",".join(["0"] * 50),
        f" {make_beta_csv(50)} \r\n",
        make_beta_csv(2),
        make_beta_csv(2),
        make_beta_csv(1),
    ]
    beta_texts += [
        None,
        "",
        f"{duplicate_beta},",
        f"{make_beta_csv(2)}\n{make_beta_csv(2)}",
        "nan,1",
        "1e999,1",
        BOM + make_beta_csv(2),
    ]
    valid_lines = [f"1,{x[1]:.3f},{y:.3f}" for x, y in make_examples(4, 60)[:60]]
    splits = ("train", "test")
    csv_lines = [
        (f"{s}/{i % 3}.csv", s, text)
        for s in splits
        for i, text in enumerate(valid_lines)
    ]
    csv_lines = csv_lines[:80] + [
        ("odd.csv", s, t) for s in splits for t in _EDGE_CASE_CSV_LINES
    ]
    return {
        "examples": examples + examples[::11],
        "wide_examples": [(i, x, y) for i, (x, y) in enumerate(make_examples(2000, 9))],
        "embeddings": [
            (i, x, i % 7 or None) for i, (x, _) in enumerate(make_examples(64, 90))
        ],
        "beta_files": [
            (i, f"path{'aAb'[i % 3]}", text) for i, text in enumerate(beta_texts)
        ],
        "example_lines": [(i, *line) for i, line in enumerate(csv_lines)],
        "fit_runs": [
            (1, None, None, None),
            (2, 0.5, 3, 0.0),
            (3, 1.0, 7, -1.0),
            (4, 0.1, None, 1000.0),
            (5, -0.5, None, None),
            (6, None, 0, None),
            (7, math.nan, None, None),
            (-8, None, None, math.inf),
        ],
    }
