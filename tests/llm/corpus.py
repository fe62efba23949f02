"""Helpers for building small synthetic corpora and loading sample tables as Python rows."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_same_table

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row count score rank fingerprint shingles window tie origin pool draw epoch n_tokens blocks last host
    path winners sha256 original point tier arc first end spans snippet gram _salt a.b""".split()


def create_df(
    spark: SparkSession, schema: pa.Schema, rows, partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from null-padded tuples, with extra columns to test name collisions."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_cols = [
        lit("clash").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in schema.names
    ]
    return spark.createDataFrame(table).repartition(partitions).select("*", *extra_cols)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sort_nulls_first(
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def sample(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def prose(rng: Random, num_words: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(num_words)
    ]


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, table_name: str, query: str
) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{data_dir}/{table_name}.parquet')"
        )
        assert_same_table(actual_df.toArrow(), pa.table(connection.sql(query)))


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD", "SinglePartition")
    )
