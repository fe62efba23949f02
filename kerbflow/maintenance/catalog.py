"""Build a data catalog by crawling the files in the lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr, inline, lit
from pyspark.sql.types import StructField, StructType

from kerbflow.analytics.quality import VARCHAR_LENGTH
from kerbflow.feeds import FEEDS, TEXT
from kerbflow.operators.grouping import union_by_name
from kerbflow.sources.files import Folder
from kerbflow.sources.lake import Lake
from kerbflow.sources.versioned import VersionedTable
from kerbflow.sources.warehouse import MYSQL

_VARCHAR = f"VARCHAR({VARCHAR_LENGTH})"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def crawl(
    lake: Lake,
    catalog: VersionedTable,
    dataset_names: Sequence[str] = tuple(f.name for f in FEEDS),
) -> None:
    """Register each dataset as a temp view of the same name, and overwrite ``catalog`` with one row per column.

    Schemas are inferred from the files rather than the feed definitions, so any dataset can be crawled.
    """
    entries = []
    for name in dataset_names:
        dataset = lake.open(name)
        dataset.createOrReplaceTempView(name)
        columns = [
            _describe_column(field, ordinal)
            for ordinal, field in enumerate(dataset.schema, start=1)
        ]
        stats = dataset.agg(
            array(*columns).alias("columns"), count("*").alias("row_count")
        )
        entries.append(
            stats.select(lit(name).alias("feed"), inline("columns"), "row_count")
        )
    catalog.replace(union_by_name(entries))


def register_tables(
    lake: Lake,
    database: str,
    dataset_names: Sequence[str] = tuple(f.name for f in FEEDS),
) -> None:
    """Register each dataset as an external table in the metastore, making it available to later sessions.

    Rerunning picks up new date partitions, columns and versions. Data files are not modified. Raises
    ``ValueError`` if a non-external table with the same name exists.
    """
    spark = lake.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {MYSQL.quote(database)}")
    for name in dataset_names:
        table_name, schema = (
            f"{MYSQL.quote(database)}.{MYSQL.quote(name)}",
            lake.open(name).schema,
        )
        if (
            spark.catalog.tableExists(table_name)
            and spark.catalog.getTable(table_name).tableType != "EXTERNAL"
        ):
            raise ValueError(f"{table_name} exists and is no external table")
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        location = Folder(spark, lake.dataset(name)).qualified()
        if VersionedTable.exists_at(spark, location):
            _register_date_partitions(
                VersionedTable.open(spark, location), table_name, schema, location
            )
        else:
            spark.catalog.createTable(table_name, location, "parquet")
            if any(
                column.isPartition for column in spark.catalog.listColumns(table_name)
            ):
                spark.catalog.recoverPartitions(table_name)


def _register_date_partitions(
    table: VersionedTable, table_name: str, schema: StructType, location: str
) -> None:
    """Create the external table and register each date partition at its current location."""
    partition_col = table.partition_by
    run_sql = table.spark.sql
    run_sql(
        f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet PARTITIONED BY ({partition_col}) LOCATION {location!r}"
    )
    partition_specs = [
        f"PARTITION ({partition_col} = {'NULL' if day == _NULL_PARTITION else repr(day)}) LOCATION {path!r}"
        for day in table.partitions
        for path in table.folders([day])
    ]
    if partition_specs:
        run_sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")


def _describe_column(field: StructField, ordinal: int) -> Column:
    data_type = field.dataType.simpleString().removesuffix("_ntz")
    max_length = "int(NULL)"
    warehouse_type = repr(MYSQL.types.get(data_type, _VARCHAR))
    if field.dataType == TEXT:
        max_length = f"max(length({MYSQL.quote(field.name)}))"
        warehouse_type = (
            f"if({max_length} > {VARCHAR_LENGTH}, {warehouse_type}, '{_VARCHAR}')"
        )
    return expr(
        f"""struct({field.name!r} AS column_name, {ordinal} AS ordinal, {data_type!r} AS data_type,
                   {max_length} AS max_length, {warehouse_type} AS warehouse_type)"""
    )


def create_statements(catalog: DataFrame) -> dict[str, str]:
    """Return a MySQL ``CREATE TABLE IF NOT EXISTS`` statement for each dataset in the catalog."""
    tables: dict[str, dict[str, str]] = {}
    for row in sorted(
        catalog.select("feed", "ordinal", "column_name", "warehouse_type").collect()
    ):
        tables.setdefault(row.feed, {})[row.column_name] = row.warehouse_type
    return {
        name: f"CREATE TABLE IF NOT EXISTS {MYSQL.table_definition(name, columns)};"
        for name, columns in tables.items()
    }
