"""Data skew mitigation: repartitioning, broadcasting and salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from kerbflow.operators.grouping import union_by_name
from kerbflow.workspace import materialize

SALT = "_salt"
_BROADCAST_BYTES = 32 << 20


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into the configured number of shuffle partitions, ahead of a high fan-out step.

    Adaptive query execution (AQE) sizes tasks by input, so it would run a small input with a large output in one task.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping keys, while allowing AQE's skew join optimisation.

    Spark splits a skewed partition only if both sides come directly from a shuffle, and an aggregate is
    already partitioned by its keys. Recomputing the keys hides that, at the cost of shuffling the small side.
    """
    return df.join(
        agg_df.withColumns({key: greatest(key, key) for key in keys}), list(keys), how
    )


def broadcast_if_small(df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Materialise the narrow side of a join, and add a broadcast hint if its row count keeps it within the size limit.

    ``row_bytes`` is an upper bound on row size. A larger table falls back to a shuffle join; because it is
    read directly from files, AQE can still split the other side's hot keys.
    """
    table = materialize(df)
    return broadcast(table) if table.count() * row_bytes <= _BROADCAST_BYTES else table


def find_hot_keys(counts: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    """Return the keys with more than a tenth of an average shuffle partition's rows, weighting rows by ``weight``.

    There are fewer than ten such keys per partition at any input size, so the result has a broadcast hint.
    """
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    avg_partition_rows = counts.agg(F.sum(weight) / num_partitions).scalar()
    key_counts = counts.groupBy(*keys).agg(F.sum(weight).alias("_rows"))
    return broadcast(
        materialize(
            key_counts.filter(col("_rows") > avg_partition_rows / 10).select(*keys)
        )
    )


def salt_hot_groups(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int,
    pairwise: bool = True,
    staged: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to two DataFrames so that partitioning them on ``keys`` and salt is balanced.

    A group with more than ``rows_per_salt`` rows in ``skewed_df`` is split across several salts, and its rows
    in ``replicated_df`` are replicated to each. All other rows get salt 0. Replication is cheap relative to
    ``pairwise`` work; otherwise salts are capped so that each has at least as many skewed rows as replicas.

    With ``staged``, the hot groups are materialised until the application ends. Disable it for jobs that run indefinitely.
    """
    sides = [skewed_df] if pairwise else [skewed_df, replicated_df]
    tagged_keys = union_by_name(
        side.select(*keys, lit(index).alias("_side"))
        for index, side in enumerate(sides)
    )
    required_salts = expr(
        f"ceil(count_if(_side = 0) / greatest(count_if(_side = 1), {rows_per_salt}))"
    )
    hot_keys = (
        tagged_keys.groupBy(*keys)
        .agg(required_salts.alias("_salts"))
        .filter("_salts > 1")
    )
    hot_keys = broadcast_if_small(hot_keys, row_bytes=128) if staged else hot_keys
    num_salts = coalesce("_salts", lit(1))

    # Row content and input partition id are stable across task retries; the partition id spreads duplicate rows.
    salt = pmod(xxhash64(*skewed_df.columns, "_origin"), num_salts)
    skewed_df = skewed_df.withColumn("_origin", spark_partition_id())
    skewed_df = skewed_df.join(hot_keys, list(keys), "left").withColumn(SALT, salt)
    replicated_df = replicated_df.join(hot_keys, list(keys), "left").withColumn(
        SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return skewed_df.drop("_salts", "_origin"), replicated_df.drop("_salts")
