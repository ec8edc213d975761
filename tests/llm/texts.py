"""Synthetic text and document generators for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchledger.scratch import materialize

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "ve", "no", "pi", "dal"],
    "bb": ["sch", "ung", "ö", "keit", "ber", "tz", "ein", "ach", "ü", "pf"],
    "cc": ["жи", "ра", "ост", "ни", "ко", "вы", "ля", "ем", "ду", "ще"],
}

VERY_LONG_TEXT = "kalo mitu rensa veno pidal sami. " * 60_000

# Null, empty and unusual texts, duplicate rows, one id shared by two texts, and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r"),
    (9004, "12 + 34 = 46 !!"),
    (9005, "\0 ﻿ é́ \U0001f600 x ▁"),
    (9006, VERY_LONG_TEXT),
    (9007, "k" * 300_000),
    (9008, "kalo mitu"),
    (9008, "kalo mitu"),
    (9009, "one text"),
    (9009, "another text"),
    (None, "no id here"),
    (None, "nor here"),
    (None, None),
]

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = [
    "doc",
    "twin",
    "row",
    "score",
    "cut",
    "ids",
    "tokens",
    "count",
    "fingerprint",
    "a.b c",
]


def random_words(rng: Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def random_text(rng: Random, count: int, language: str = "aa") -> str:
    return " ".join(random_words(rng, count, language))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a (doc_id, text, ...) DataFrame in up to two partitions, with CONFLICTING_COLUMNS added."""
    schema = "doc_id long, text string" + (f", {extra_schema}" if extra_schema else "")
    conflicting_exprs = (f"'extra' as `{name}`" for name in CONFLICTING_COLUMNS)
    return table(spark, rows, schema).selectExpr("*", *conflicting_exprs)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the rows, backed by up to two Parquet files."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return materialize(spark.createDataFrame(arrow_table).coalesce(2))


def make_skewed_near_duplicates() -> tuple[list[str], list[int]]:
    """Return synthetic texts that are mostly boilerplate, and the indices of the near duplicates.

    Each near duplicate differs from its source by one word. Other texts with the same boilerplate,
    which is too short to be removed, appear before the source and between it and its duplicate.
    """
    rng, texts, duplicate_indices = Random(10), [], []
    for _ in range(12):
        boilerplate, suffix = random_words(rng, 44), random_words(rng, 5)
        distractors = [boilerplate + random_words(rng, 6, "bb") for _ in range(60)]
        texts += [
            *distractors[:30],
            [*boilerplate, "one", *suffix],
            *distractors[30:],
            [*boilerplate, "two", *suffix],
        ]
        duplicate_indices.append(len(texts) - 1)
    return list(map(" ".join, texts)), duplicate_indices
