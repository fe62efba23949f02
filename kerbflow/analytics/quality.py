"""The quality of landed records. Functions over several feeds take them as a mapping by name."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    when,
)

from kerbflow.feeds import ENVELOPE
from kerbflow.functions.geo import (
    IS_VALID_POSITION,
    COORDINATES_IN_RANGE,
    POSITION_COLUMNS,
    with_coordinates,
)
from kerbflow.functions.values import VALID_RANGES, ALLOWED_VALUES
from kerbflow.operators.grouping import union_by_name

VARCHAR_LENGTH = 255


def validate_locations(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every record's position as coordinates, or the reason why it is not usable."""
    texts = union_by_name(
        rows.select(lit(name).alias("feed"), "id", "lat_lon")
        for name, rows in feeds.items()
    )
    verdict = (
        when(expr(IS_VALID_POSITION), "valid")
        .when(coalesce("lat_lon", lit("")) == "", "missing")
        .when(col("latitude").isNull(), "malformed")
        .when(expr(COORDINATES_IN_RANGE), "no_fix")
        .otherwise("out_of_range")
    )
    usable = (
        when(expr(IS_VALID_POSITION), col(axis)).alias(axis)
        for axis in POSITION_COLUMNS
    )
    return with_coordinates(texts).select(
        *texts.columns, verdict.alias("verdict"), *usable
    )


def _listed(findings: Iterable[str]) -> Column:
    """The SQL structs that are not null, as an array. It is null without any, so sound rows build no array."""
    candidates = ", ".join(findings)
    return expr(
        f"if(coalesce({candidates}) IS NULL, NULL, array_compact(array({candidates})))"
    )


def _build_violation_sql(
    condition: str, column: str, problem: str, *details: str
) -> str:
    fields = ", ".join(
        [f"'{column}' AS column_name", f"'{problem}' AS problem", *details]
    )
    return f"if({condition}, struct({fields}), NULL)"


def find_rule_violations(columns: Iterable[str]) -> Column:
    """The rules that a record breaks, as an array of ``column_name`` and ``problem``; null if it is sound."""
    checks = []
    for name in columns:
        if name in ENVELOPE.columns:
            checks.append(_build_violation_sql(f"{name} IS NULL", name, "missing"))
        elif name in VALID_RANGES:
            low, high = VALID_RANGES[name]
            checks.append(
                _build_violation_sql(
                    f"{name} NOT BETWEEN {low} AND {high}", name, "out_of_range"
                )
            )
        elif name in ALLOWED_VALUES:
            labels = ", ".join(f"'{label}'" for label in ALLOWED_VALUES[name])
            checks.append(
                _build_violation_sql(f"{name} NOT IN ({labels})", name, "unknown_label")
            )
    return _listed(checks)


def find_warehouse_violations(
    feeds: Mapping[str, DataFrame], longest_text: int = VARCHAR_LENGTH
) -> DataFrame:
    """The values that ``VARCHAR`` and plain ``DOUBLE`` columns would reject, one row each."""

    def checks(rows: DataFrame) -> Iterable[str]:
        for name, data_type in rows.dtypes:
            if data_type == "string":
                # Counting bytes is free and rules out nearly every value before characters are counted.
                too_long = f"octet_length({name}) > {longest_text} AND length({name}) > {longest_text}"
                yield _build_violation_sql(
                    too_long, name, "too_long", f"length({name}) AS text_length"
                )
            elif data_type == "double":
                # NaN sorts above infinity.
                yield _build_violation_sql(
                    f"abs({name}) >= double('inf')",
                    name,
                    "not_finite",
                    "int(NULL) AS text_length",
                )

    return union_by_name(
        rows.select(lit(name).alias("feed"), "id", inline(_listed(checks(rows))))
        for name, rows in feeds.items()
    )


def profile_columns(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: rows, nulls, exact distinct values, and the count of the most frequent value.

    All columns of all feeds are counted in one scan and one large shuffle.
    """
    # A value goes in one of three typed slots, so that numbers and times need not be spelt out as text.
    slots = {
        "double": "string(NULL), {}, bigint(NULL)",
        "timestamp": "string(NULL), double(NULL), unix_micros({})",
        "string": "string({}), double(NULL), bigint(NULL)",
    }
    names, cells = [], []
    for feed, rows in feeds.items():
        values = []
        for name, data_type in rows.dtypes:
            values.append(
                f"{len(names)}, {slots.get(data_type, slots['string']).format(name)}"
            )
            names.append([feed, name])
        cells.append(
            rows.selectExpr(
                f"stack({len(values)}, {', '.join(values)}) AS (column_no, text, real, whole)"
            )
        )

    frequencies = (
        union_by_name(cells).groupBy("column_no", "text", "real", "whole").count()
    )
    is_null = col("text").isNull() & col("real").isNull() & col("whole").isNull()
    # A count of zero for every column keeps those of an empty feed in the profile.
    numbers = frequencies.sparkSession.range(len(names), numPartitions=1)
    zeros = numbers.selectExpr("int(id) AS column_no", "0L AS count")
    label = from_json(lit(json.dumps(names)), "array<array<string>>")[col("column_no")]
    return (
        union_by_name([frequencies, zeros])
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(col("count"))).alias("top_count"),
        )
        .select(label[0].alias("feed"), label[1].alias("column_name"), "*")
        .drop("column_no")
    )
