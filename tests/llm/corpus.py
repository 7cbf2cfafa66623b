"""Helpers for building small test corpora. All words are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clerkwork.operators.frames import column_named

SYLLABLES = "ka lo mi ten ru sha vé nor pli das ue zö bri cam feh".split()
# Column names that the operators use internally, and names that need quoting.
CLASHING_NAMES = """
    _digest _class _salt _fields _source _share _epoch _target _original _features _suffix_1 _counts_2
    digest item key size count cut weight sketch a.b `c
""".split()


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: Random, count: int) -> str:
    return " ".join(words(rng, count))


def junk(rng: Random, count: int) -> str:
    add_noise = rng.choice(
        [
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word}$$$",
            lambda word: f"{word} |",
        ]
    )
    return " ".join(map(add_noise, words(rng, count)))


def edited(rng: Random, text: str, num_edits: int) -> str:
    parts = text.split()
    for index, word in zip(
        rng.sample(range(len(parts)), num_edits), words(rng, num_edits)
    ):
        parts[index] = word
    return " ".join(parts)


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns named after ``CLASHING_NAMES`` and ``output_columns``, plus a map (Spark cannot hash or compare it)."""
    extra_columns = {name: lit("mine") for name in [*CLASHING_NAMES, *output_columns]}
    return df.withColumns(extra_columns | {"properties": create_map(lit("a"), lit(1))})


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    assert len(set(df.columns)) == len(df.columns)
    assert {
        value
        for row in df.select(*map(column_named, CLASHING_NAMES)).collect()
        for value in row
    } == {"mine"}


def compute_components(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return each row's id, degree and the minimum id in its connected component. Edges are pairs of row indices."""
    degrees = [0] * len(ids)
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        merged = components[a] | components[b]
        for row in merged:
            components[row] = merged
    min_ids = [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
    return list(zip(ids, degrees, min_ids))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_executed_plan(df)
        for keyword in ("Python", "Pandas", "ArrowEval", "MapInArrow")
    )
