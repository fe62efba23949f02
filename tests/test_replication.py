"""Tests for replication to an embedded database across restarts, crashes and task retries."""

from collections import Counter
from dataclasses import replace

import pytest

from kerbflow.feeds import GPS
from kerbflow.sources.lake import Lake
from kerbflow.sources.warehouse import MYSQL, Warehouse
from tests.rows import add_file, timestamp_at, to_multiset, create_df, records, table


@pytest.fixture
def warehouse(spark):
    return Warehouse.embedded(spark)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), files_per_batch=1)


def land_gps_records(lake, *record_ids):
    add_file(
        lake.dataset(GPS.name),
        table(GPS.name, [{"id": record_id} for record_id in record_ids]),
    )


def ids(warehouse):
    return Counter(row["id"] for row in records(warehouse.read(GPS.name, GPS.schema)))


def count_staging_tables(warehouse):
    with warehouse.transaction() as transaction:
        return transaction.number(
            "SELECT COUNT(*) FROM SYS.SYSTABLES WHERE TABLENAME LIKE 'kerbflow_stage%'"
        )


def test_stores_timestamps_as_utc_and_rejects_non_utc_jvm_timezone(spark, warehouse):
    df = create_df(spark, GPS.name, [{"event_time": timestamp_at(12 * 3600)}])
    timezone_class = spark._jvm.java.util.TimeZone
    warehouse.create_table(GPS.name, GPS.schema)
    warehouse.append(GPS.name, df)
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    try:
        for operation in (
            lambda: warehouse.append(GPS.name, df),
            lambda: warehouse.read(GPS.name, GPS.schema),
        ):
            with pytest.raises(Exception, match="would shift"):
                operation()
    finally:
        timezone_class.setDefault(original_timezone)
    with warehouse.transaction() as transaction:
        assert transaction.numbers('SELECT HOUR("event_time") FROM "gps_data"', 1) == [
            (12,)
        ]


def test_large_read_balances_time_partitions_and_pushes_down_non_string_filters(
    spark, warehouse
):
    timestamps = [
        None,
        *[timestamp_at(-(10**9))] * 19,
        *(timestamp_at(hour * 3600) for hour in range(60)),
    ]
    source_df = create_df(
        spark,
        GPS.name,
        [{"id": "a ", "event_time": ts, "speed": 5} for ts in timestamps],
    )
    warehouse.create_table(GPS.name, GPS.schema)
    warehouse.append(GPS.name, source_df)
    stored_df = replace(warehouse, connections=4, rows_per_read=10).read(
        GPS.name, GPS.schema
    )
    assert to_multiset(stored_df) == to_multiset(source_df)
    assert sorted(
        to_multiset(stored_df.selectExpr("spark_partition_id()")).values()
    ) == [19, 20, 20, 21]
    filtered_df = stored_df.filter("speed > 1 AND id = 'a'")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        filtered_df.count() == 0
        and "*GreaterThan(speed,1.0)" in plan
        and "EqualTo" not in plan
    )


def test_repr_hides_credentials_and_ddl_quotes_identifiers(spark):
    # These are dummy credentials.
    remote = Warehouse(
        spark,
        "jdbc:mysql://db.invalid/city?password=made-up",
        "made-up-user",
        "made-up-password",
    )
    assert "made-up" not in repr(remote)
    assert (
        remote.dialect.table_definition("a`b", {"year": MYSQL.types["int"]})
        == "`a``b` (`year` INT)"
    )
