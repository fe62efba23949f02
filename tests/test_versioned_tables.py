import random
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from kerbflow.sources import versioned
from kerbflow.sources.versioned import BatchId, UpsertTable, VersionedTable
from tests.rows import to_multiset, create_df, setting


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "part string, value int", pairs)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path), "part")


def values(table, partitions=None):
    return sorted(value for (value,) in to_multiset(table.read(partitions)).elements())


def test_appends_and_replaces_partitions(rows, open_table):
    assert open_table().append(rows(("a", 1), ("b", 2), ("c", 3))) == ["a", "b", "c"]
    open_table().append(rows(("a", 4)))
    open_table().replace(rows(("b", 5)), ["b", "c"])
    assert (
        values(open_table()),
        values(open_table(), ["a"]),
        values(open_table(), ["c"]),
    ) == ([1, 4, 5], [1, 4], [])


def test_batch_append_is_idempotent_per_stream(rows, open_table):
    for batch_id in (BatchId("one", 0), BatchId("one", 0), BatchId("two", 0)):
        assert open_table().append(rows(("a", 1)), batch_id) == ["a"]
    assert values(open_table()) == [1, 1]


def test_failed_write_leaves_table_unchanged(rows, open_table):
    open_table().append(rows(("a", 1)))
    failing_df = (
        rows(("a", 2))
        .repartition(2)
        .withColumn("value", raise_error("disk full").cast("int"))
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        open_table().replace(failing_df)
    assert values(open_table()) == [1]


def test_rejects_concurrent_writer(rows, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rows(("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows(("a", 2)))
    assert values(open_table()) == [1]


def test_reader_sees_versions_committed_after_opening_table(rows, open_table):
    reader, writer = open_table(), open_table()
    for value in (1, 2):
        writer.replace(rows(("a", value)))
        assert values(reader) == [value]


def test_rejects_table_path_containing_unrelated_data(tmp_path, open_table):
    (tmp_path / "part-0.parquet").touch()
    with pytest.raises(ValueError, match="other data"):
        open_table()


def test_rejects_reopening_with_different_partition_column(
    spark, tmp_path, rows, open_table
):
    open_table().append(rows(("a", 1)))
    with pytest.raises(ValueError, match="divided by part"):
        VersionedTable(spark, str(tmp_path), "other")


def test_writer_vacuums_only_its_own_folders_after_retention_expires(
    spark, rows, open_table, monkeypatch
):
    clock = SimpleNamespace(time=lambda: 0)
    monkeypatch.setattr(versioned, "time", clock)
    open_table().append(rows(("a", 0)))
    with setting(spark, versioned.RETENTION_SETTING, 100):
        table = open_table()
    folders = table.folders()
    for now in (1, 2, 3, 4, 102):
        assert (
            all(Path(folder).exists() for folder in folders)
            and not table.unused_folders()
        )
        clock.time = partial(float, now)
        table.replace(rows(("a", now)))
        folders += table.folders()
    assert [Path(folder).exists() for folder in folders] == [
        True,
        False,
        True,
        True,
        True,
        True,
    ]
    assert table.unused_folders() == [folders[0]]


def test_coalesce_compacts_multiple_appends(rows, open_table):
    table = open_table()
    for value in range(3):
        table.append(rows(("a", value)))
    table.coalesce(most_folders=2)
    assert (len(table.folders()), values(table)) == (1, [0, 1, 2])


def test_small_upserts_do_not_rewrite_large_layer(spark, tmp_path):
    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    rng = random.Random(1)
    expected = {key: rng.random() for key in range(5000)}
    table = UpsertTable(spark, str(tmp_path), get_max_per_key, small_layer_bytes=0)
    table.upsert(create_df(spark, "key int, value double", expected.items()))
    for version in range(1, 8):
        changes = {version % 3: float(version), 9000 + version: 0.5}
        table.upsert(create_df(spark, "key int, value double", changes.items()))
        expected |= changes
    assert dict(
        to_multiset(table.read()).elements()
    ) == expected and table.read().count() == len(expected)
    assert len(list(tmp_path.glob("*/layer=0"))) == 1
    assert 2 <= table.layer_count <= 4
