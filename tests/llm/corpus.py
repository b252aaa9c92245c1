"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.compare import assert_same_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n",
    "x",
    "12 34!",
    'naïve ÉTÉ İ ß 日本語 🚚\x00\u00a0\u2028 it\'s\r\n\\ "quoted"',
]
# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "item pivot component digest bands keys first count word ids row rank part position lot label teacher facts "
    "score kept length start offset sequence_id vector low document text_hash lines_kept _salt _word"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    rows = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(rows).coalesce(3)


def create_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def brute_force_components(
    items: Iterable, are_linked: Callable[[object, object], bool]
) -> dict:
    """Map each item to the smallest item in its connected component, by checking every pair."""
    component_ids = {item: item for item in items}
    for left, right in combinations(component_ids, 2):
        if component_ids[left] != component_ids[right] and are_linked(left, right):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                item: low if component_id == high else component_id
                for item, component_id in component_ids.items()
            }
    return component_ids


def assert_matches_duckdb(
    result: DataFrame, data_dir: str, table_name: str, sql: str
) -> None:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
    )
    expected = connection.execute(sql)
    assert result.columns == [column for column, *_ in expected.description]
    assert_same_rows(result, expected.fetchall())
