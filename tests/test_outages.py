"""Test outage detection against a pure-Python reference and on edge cases. All ticks are synthetic."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from kerbflow.analytics.ticks import detect_outages
from kerbflow.operators.sequences import SLICE_SETTING
from tests.rows import timestamp_at, to_multiset, create_df, setting

SCHEMA = "device_id string, event_time timestamp"


def collect_outages(spark, ticks, feeds, **thresholds):
    feed_dfs = {name: create_df(spark, SCHEMA, rows) for name, rows in feeds.items()}
    return to_multiset(
        detect_outages(create_df(spark, SCHEMA, ticks), feed_dfs, **thresholds)
    )


def find_missed_tick_runs(ticks, received_ticks):
    runs = [[]]
    for device, time in sorted(ticks):
        if runs[-1] and (
            runs[-1][-1][0] != device or (time - runs[-1][-1][1]).total_seconds() > 600
        ):
            runs.append([])
        if (device, time) in received_ticks:
            runs.append([])
        else:
            runs[-1].append((device, time))
    return runs


@pytest.mark.parametrize("min_ticks", [1, 2, 3])
@pytest.mark.parametrize("slice_s", [1, 200, 10**9])
def test_outages_match_reference_when_feeds_fail_independently(
    spark, slice_s, min_ticks
):
    rng, ticks = random.Random(1), []
    for device in ("van", "bus"):
        ticks += [
            (device, timestamp_at(s))
            for s in accumulate(rng.choices([30, 600, 600.000001], [20, 1, 1], k=400))
        ]
    delivery_rates = {"good": 0.9, "patchy": 0.5, "poor": 0.1}
    feeds = {
        name: {tick for tick in ticks if rng.random() < rate}
        for name, rate in delivery_rates.items()
    }
    expected = Counter(
        (name, *run[0], run[-1][1], len(run))
        for name, received_ticks in feeds.items()
        for run in find_missed_tick_runs(ticks, received_ticks)
        if len(run) >= min_ticks
    )
    with setting(spark, SLICE_SETTING, slice_s):
        assert (
            collect_outages(
                spark, rng.sample(ticks, len(ticks)), feeds, min_ticks=min_ticks
            )
            == expected
        )


def test_nulls_and_duplicates_add_no_ticks_but_null_timestamp_marks_sensor_present(
    spark,
):
    ticks = [
        (device, time)
        for device in ("van", "", None)
        for time in (timestamp_at(0), timestamp_at(30), timestamp_at(60), None)
    ]
    feeds = {
        "untimed": [("van", None), (None, None)],
        "between": [("", timestamp_at(15)), (None, timestamp_at(15))] * 2,
        "empty": [],
    }
    assert collect_outages(spark, ticks * 2, feeds) == {
        ("untimed", "van", timestamp_at(0), timestamp_at(60), 3): 1,
        ("between", "", timestamp_at(0), timestamp_at(60), 3): 1,
    }


def test_no_outages_without_ticks(spark):
    assert not collect_outages(spark, [], {"gps": [("van", timestamp_at(0))]})
