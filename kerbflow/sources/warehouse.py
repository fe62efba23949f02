"""JDBC access to the warehouse's relational tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    java_method,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from kerbflow.feeds import DOUBLE, TEXT, TIME
from kerbflow.functions.clock import from_utc_ntz, to_utc_ntz
from kerbflow.functions.values import finite_or_null
from kerbflow.sources.files import Folder
from kerbflow.workspace import is_single_process, scratch_folder

SETTING_PREFIX = "spark.kerbflow.warehouse."

# JDBC converts timestamps using the JVM's default time zone, so that zone must be an alias of UTC.
_UTC_NAMES = "^(Etc/)?(UTC|UCT|GMT([+-]?0)?|Greenwich|Universal|Zulu|Z)$"
_NON_UTC_ERROR_MESSAGE = (
    "warehouse times would shift: start every JVM with TZ=UTC or -Duser.timezone=UTC"
)
# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL and JDBC settings. ``types`` maps Spark type names to SQL column types."""

    jdbc_class: str
    quote_mark: str
    types: Mapping[str, str]
    url_options: Mapping[str, str] = field(default_factory=dict)

    def quote(self, name: str) -> str:
        quote_char = self.quote_mark
        return f"{quote_char}{name.replace(quote_char, quote_char * 2)}{quote_char}"

    def table_definition(self, table: str, column_types: Mapping[str, str]) -> str:
        """Return the table name and column definitions for a ``CREATE TABLE`` statement."""
        columns = ", ".join(
            f"{self.quote(name)} {sql_type}" for name, sql_type in column_types.items()
        )
        return f"{self.quote(table)} ({columns})"


# Text columns are unbounded because the maximum length is unknown when a stream creates the table.
MYSQL = Dialect(
    jdbc_class="com.mysql.cj.jdbc.Driver",
    quote_mark="`",
    types={
        "string": "LONGTEXT",
        "int": "INT",
        "bigint": "BIGINT",
        "double": "DOUBLE",
        "date": "DATE",
        "timestamp": "DATETIME(6)",
    },
    url_options={"rewriteBatchedStatements": "true"},
)
DERBY = Dialect(
    jdbc_class="org.apache.derby.iapi.jdbc.AutoloadedDriver",
    quote_mark='"',
    types={**MYSQL.types, "string": "CLOB", "timestamp": "TIMESTAMP"},
)
DIALECTS = {"jdbc:mysql:": MYSQL, "jdbc:derby:": DERBY}


class Transaction:
    """A transaction on a single JDBC connection."""

    def __init__(self, connection) -> None:
        self._connection = connection
        self._statement = connection.createStatement()

    def has_table(self, table: str) -> bool:
        connection = self._connection
        result_set = connection.getMetaData().getTables(
            connection.getCatalog(), connection.getSchema(), table, None
        )
        # getTables treats the name as a LIKE pattern, where an underscore matches any character.
        while result_set.next():
            if result_set.getString("TABLE_NAME") == table:
                return True
        return False

    def execute(self, statement: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._statement.executeLargeUpdate(statement)

    def number(self, query: str) -> int | None:
        """Execute a scalar query and return its integer result, or None if there are no rows."""
        return next((value for (value,) in self.numbers(query, 1)), None)

    def numbers(self, query: str, num_columns: int) -> list[tuple[int, ...]]:
        """Execute a query and return its rows as tuples of integers."""
        result_set = self._statement.executeQuery(query)
        rows = []
        while result_set.next():
            rows.append(tuple(result_set.getLong(i + 1) for i in range(num_columns)))
        return rows


@dataclass(frozen=True)
class Warehouse:
    """A relational database. Requires its JDBC driver on Spark's classpath.

    Executors read and write rows directly, using at most ``connections`` connections per table.
    Timestamps are stored as UTC, and JVMs in any other time zone raise an error. The URL and credentials
    are excluded from ``repr``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    connections: int = 16
    rows_per_insert: int = 10_000
    rows_per_read: int = 500_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Warehouse:
        """The database in ``spark.kerbflow.warehouse.url``, ``.user`` and ``.password``.

        A single-process session without these settings gets a new embedded database.
        """
        url, user, password = (
            spark.conf.get(SETTING_PREFIX + key, None)
            for key in ("url", "user", "password")
        )
        return cls(spark, url, user, password) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Warehouse:
        """Create an empty Derby database embedded in Spark's JVM. Other processes cannot access it."""
        if not is_single_process(spark):
            raise RuntimeError(
                "executors in other processes cannot see an embedded database; "
                f"set {SETTING_PREFIX}url to a database that all of them reach"
            )
        scratch_uri = urlparse(scratch_folder(spark, "warehouse"))
        location = f"memory:{uuid.uuid4().hex}"
        if scratch_uri.scheme in ("", "file"):
            location = f"{scratch_uri.path}/database"
            Folder(spark, scratch_uri.geturl()).create()
            properties = spark._jvm.java.lang.System.getProperties()
            properties.putIfAbsent(
                "derby.stream.error.file", f"{scratch_uri.path}/derby.log"
            )
            # A large shard escalates to a table lock, so disable the lock timeout to let other shards wait.
            properties.putIfAbsent("derby.locks.waitTimeout", "-1")
        warehouse = cls(spark, f"jdbc:derby:{location};create=true", connections=2)
        with warehouse.transaction():
            return warehouse

    @property
    def dialect(self) -> Dialect:
        for prefix, dialect in DIALECTS.items():
            if self.url.startswith(prefix):
                return dialect
        raise ValueError(
            f"the warehouse address must start with one of {', '.join(DIALECTS)}"
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back if the block raises."""
        jvm = self.spark._jvm
        registry = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
        )
        registry.register(self.dialect.jdbc_class)
        properties = getattr(jvm, "java.util.Properties")()
        for name, value in self._connection_options().items():
            properties.setProperty(name, value)
        connection = getattr(jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def has_table(self, table: str) -> bool:
        with self.transaction() as transaction:
            return transaction.has_table(table)

    def create_table(self, table: str, schema: StructType) -> None:
        """Create a table from a Spark schema, without key constraints. An existing table is left unchanged."""
        types = self.dialect.types
        columns = {
            column.name: types.get(column.dataType.simpleString(), types["string"])
            for column in schema
        }
        self.define_table(table, columns)

    def define_table(self, table: str, column_types: Mapping[str, str]) -> None:
        """Create a table from native SQL column types, unless it already exists or is created concurrently."""
        if self.has_table(table):
            return
        try:
            with self.transaction() as transaction:
                transaction.execute(
                    f"CREATE TABLE {self.dialect.table_definition(table, column_types)}"
                )
        except Py4JJavaError:
            if not self.has_table(table):
                raise

    @contextmanager
    def staging_table(self, schema: StructType) -> Iterator[str]:
        """Create a staging table, yield its name and drop it on exit."""
        table = f"kerbflow_stage_{uuid.uuid4().hex}"
        self.create_table(table, schema)
        try:
            yield table
        finally:
            with self.transaction() as transaction:
                transaction.execute(f"DROP TABLE {self.dialect.quote(table)}")

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows, replacing NaN and infinite values with null because databases reject them."""
        conversions = {}
        for column in df.schema:
            if column.dataType == DOUBLE:
                conversions[column.name] = finite_or_null(col(column.name))
            elif column.dataType == TIME:
                conversions[column.name] = to_utc_ntz(column.name)
            elif column.dataType.simpleString() not in self.dialect.types:
                conversions[column.name] = col(column.name).cast("string")
        write_options = {
            "numPartitions": str(self.connections),
            "batchsize": str(self.rows_per_insert),
        }
        tz = java_method(lit("java.time.ZoneId"), lit("systemDefault"))
        is_first_row = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS) == 0
        checked_df = df.filter(
            when(
                is_first_row, assert_true(tz.rlike(_UTC_NAMES), _NON_UTC_ERROR_MESSAGE)
            ).isNull()
        )
        writer = checked_df.withColumns(conversions).write
        writer.jdbc(
            self.url,
            self.dialect.quote(table),
            "append",
            self._spark_options() | write_options,
        )

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the columns in ``schema``, range-partitioning the read on the first timestamp column."""
        if not re.match(
            _UTC_NAMES, self.spark._jvm.java.time.ZoneId.systemDefault().toString()
        ):
            raise RuntimeError(_NON_UTC_ERROR_MESSAGE)
        ts_cols = [column.name for column in schema if column.dataType == TIME]
        db_schema = StructType(
            [
                StructField(c.name, TimestampNTZType()) if c.name in ts_cols else c
                for c in schema
            ]
        )
        options = {
            "customSchema": ", ".join(
                f"`{c.name}` {c.dataType.simpleString()}" for c in db_schema
            )
        }
        df = self.spark.read.jdbc(
            self.url,
            self.dialect.quote(table),
            predicates=self._time_ranges(table, ts_cols[0]) if ts_cols else None,
            properties=self._spark_options() | options,
        )
        # Databases compare text using their own collation, so use computed columns to block predicate pushdown.
        text_exprs = {
            column.name: concat(column.name, lit(""))
            for column in schema
            if column.dataType == TEXT
        }
        return df.withColumns(
            text_exprs | {name: from_utc_ntz(name) for name in ts_cols}
        ).select(*schema.names)

    def count(self, table: str) -> int:
        with self.transaction() as transaction:
            return transaction.number(
                f"SELECT COUNT(*) FROM {self.dialect.quote(table)}"
            )

    def _time_ranges(self, table: str, time_column: str) -> list[str] | None:
        """Return index-friendly range predicates, or None for a small table.

        Ranges have roughly equal row counts even when faulty clocks produce outlier timestamps.
        """
        total_rows = self.count(table)
        num_ranges = min(self.connections, -(-total_rows // self.rows_per_read))
        if num_ranges < 2:
            return None
        ts = self.dialect.quote(time_column)
        source = self.dialect.quote(table)
        hours_sql = f"SELECT YEAR({ts}) y, MONTH({ts}) m, DAY({ts}) d, HOUR({ts}) h FROM {source}"
        counts_sql = f"SELECT y, m, d, h, COUNT(*) FROM ({hours_sql} WHERE {ts} IS NOT NULL) hours GROUP BY y, m, d, h"
        with self.transaction() as transaction:
            counts = sorted(transaction.numbers(counts_sql, 5))
        starts = {}
        for (*hour, _), offset in zip(
            counts, accumulate((row[-1] for row in counts), initial=0)
        ):
            starts.setdefault(
                offset * num_ranges // total_rows,
                "'{:04d}-{:02d}-{:02d} {:02d}:00:00'".format(*hour),
            )
        bounds = list(starts.values())[1:]
        inner_ranges = [
            f"{ts} >= {low} AND {ts} < {high}" for low, high in pairwise(bounds)
        ]
        return (
            [
                f"({ts} < {bounds[0]} OR {ts} IS NULL)",
                *inner_ranges,
                f"{ts} >= {bounds[-1]}",
            ]
            if bounds
            else None
        )

    def _connection_options(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {
            **self.dialect.url_options,
            **{name: value for name, value in credentials.items() if value},
        }

    def _spark_options(self) -> dict[str, str]:
        return {"driver": self.dialect.jdbc_class, **self._connection_options()}
