"""Compare time-sliced operators with plain Python loops, using slices narrower and wider than the data gaps."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_seconds

from kerbflow.operators.asof import asof_join
from kerbflow.operators.sequences import (
    SLICE_SETTING,
    RunRule,
    take_until_first,
    find_runs,
    label_sessions,
    running_totals,
    with_neighbours,
)
from tests.rows import timestamp_at, to_multiset, create_df, records, setting

SCHEMA = "key string, event_time timestamp, state string, value bigint"


@pytest.fixture(params=[1, 70, 10**9])
def sliced(spark, request):
    with setting(spark, SLICE_SETTING, request.param):
        yield spark


def generate_sequences():
    """Return reproducible random rows for each key, ordered by event time."""
    rng, sequences = random.Random(1), {}
    for key, length in {"hot": 300, "short": 9, "single": 1}.items():
        seconds = accumulate(
            rng.choices([1, 10, 60, 60.000001, 500], [9, 9, 2, 1, 1], k=length)
        )
        sequences[key] = [
            (
                key,
                timestamp_at(s),
                *rng.choices(["a", "b", None], [8, 1, 2]),
                rng.randrange(-9, 9),
            )
            for s in seconds
        ]
    return sequences


def create_shuffled_df(spark):
    rows = [row for sequence in generate_sequences().values() for row in sequence]
    return create_df(spark, SCHEMA, random.Random(2).sample(rows, len(rows)))


def split(sequence, by_state):
    runs = [sequence[:1]]
    for prev_row, row in pairwise(sequence):
        if (by_state and row[2] != prev_row[2]) or (
            row[1] - prev_row[1]
        ).total_seconds() > 60:
            runs.append([])
        runs[-1].append(row)
    return runs


def test_with_neighbours_adds_lag_and_lead_values(sliced):
    neighbours_df = with_neighbours(
        create_shuffled_df(sliced),
        ["key"],
        ["value"],
        {"back2": -2, "back1": -1, "on1": 1},
    )
    expected = Counter()
    for sequence in generate_sequences().values():
        values = [None, None, *(row[3] for row in sequence), None]
        expected.update(
            (*row[:2], values[n], values[n + 1], values[n + 3])
            for n, row in enumerate(sequence)
        )
    assert (
        to_multiset(
            neighbours_df.selectExpr(
                "key", "event_time", "back2.value a", "back1.value b", "on1.value c"
            )
        )
        == expected
    )


def test_find_runs_aggregates_consecutive_rows(sliced):
    rule = RunRule(
        keys=["key"],
        state=["state"],
        max_gap_s=60,
        totals={"total": F.sum},
        ends=["value"],
        step=lambda before, after: F.abs(after - before),
        ahead=["state"],
    )
    actual = records(
        find_runs(
            create_shuffled_df(sliced).withColumn("total", col("value")), rule
        ).orderBy("key", "start_time")
    )
    expected = []
    for key, sequence in generate_sequences().items():
        runs = split(sequence, by_state=True)
        for run, next_run in pairwise([*runs, [[None] * 4]]):
            values = [row[3] for row in run]
            expected.append(
                {
                    "key": key,
                    "state": run[0][2],
                    "start_time": run[0][1],
                    "end_time": run[-1][1],
                    "length": len(run),
                    "is_first": run is runs[0],
                    "next_time": next_run[0][1],
                    "next_state": next_run[0][2],
                    "total": sum(values),
                    "start_value": values[0],
                    "end_value": values[-1],
                    "steps": sum(abs(b - a) for a, b in pairwise(values)),
                }
            )
    assert actual == expected


def test_label_sessions_splits_on_time_gaps(spark):
    sessions_df = label_sessions(create_shuffled_df(spark), ["key"], 60).select(
        "key", "event_time", "session_start", "position"
    )
    runs = [
        run
        for sequence in generate_sequences().values()
        for run in split(sequence, by_state=False)
    ]
    assert to_multiset(sessions_df) == Counter(
        (*row[:2], run[0][1], n) for run in runs for n, row in enumerate(run)
    )


@pytest.mark.parametrize("block_s", [1, 200, 10**9])
def test_running_totals_and_take_until_first(spark, block_s):
    block = floor(unix_seconds("event_time") / block_s)
    df = create_shuffled_df(spark).withColumns({"block": block, "top": col("value")})
    totals_df = running_totals(
        df, ["key"], "block", ["event_time"], {"value": F.sum, "top": F.max}
    )
    prefix_df = take_until_first(df, ["key"], "block", "event_time", col("value") == 8)
    expected_totals = Counter()
    expected_prefix = Counter()
    for key, sequence in generate_sequences().items():
        timestamps, values = [row[1] for row in sequence], [row[3] for row in sequence]
        expected_totals.update(
            (key, *row)
            for row in zip(timestamps, accumulate(values), accumulate(values, max))
        )
        expected_prefix.update(sequence[: [*values, 8].index(8)])
    assert (
        to_multiset(totals_df.select("key", "event_time", "value", "top"))
        == expected_totals
    )
    assert to_multiset(prefix_df.drop("block", "top")) == expected_prefix


@pytest.mark.parametrize("slice_s", [7, 900])
def test_salted_asof_join_matches_latest_reading(spark, slice_s):
    rng = random.Random(3)
    readings = [
        (rng.choice("ab"), timestamp_at(10 * rng.randrange(60)), rng.randrange(5))
        for _ in range(40)
    ]
    probes = [
        (rng.choice(["a", "b", "c", None]), timestamp_at(10 * rng.randrange(70)))
        for _ in range(150)
    ]
    probes += [readings[0][:2]] * 80 + [("a", None)] * 3

    def get_latest_reading(key, ts):
        candidates = (
            r[1:]
            for r in readings
            if ts and r[0] == key and 0 <= (ts - r[1]).total_seconds() <= 30
        )
        return max(candidates, default=(None, None))

    with setting(spark, SLICE_SETTING, slice_s):
        probes_df = create_df(
            spark, "key string, event_time timestamp", probes
        ).repartition(5)
        readings_df = create_df(
            spark,
            "key string, event_time timestamp, value int",
            [*readings, (None, timestamp_at(0), 1)],
        )
        joined_df = asof_join(
            probes_df, readings_df, ["key"], ["value"], max_age_s=30, rows_per_task=10
        )
    actual = to_multiset(
        joined_df.selectExpr(
            "key", "event_time", "latest.event_time AS read_at", "latest.value"
        )
    )
    assert actual == Counter((*probe, *get_latest_reading(*probe)) for probe in probes)
