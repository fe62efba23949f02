"""Evaluate models against simple baselines on held-out data and check for temporal leakage."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from kerbflow.models import driving_styles, road_map
from kerbflow.models.common import TRAINING_CUTOFF
from kerbflow.plans import learning
from kerbflow.plans import sql_parts as sql
from kerbflow.plans.cameras import CAMERA_MOVES_SQL
from kerbflow.plans.weather import AREA_HOUR_READINGS_SQL
from tests import awkward
from tests.compare import assert_same_table, run_query
from tests.rows import timestamp_at, create_df, records, write_tables

CUTOFF = f"TIMESTAMPTZ '{TRAINING_CUTOFF}'"

SPEED_EXAMPLES = f"""
    SELECT *, lead(speed) OVER in_order AS next_speed FROM {sql.speed_readings('gps_data')}
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
    QUALIFY {sql.seconds('event_time', 'lead(event_time) OVER in_order')} <= 120"""
AREA_HOURS = f"""
    SELECT area_lat, area_lon, hour_start, avg(air_quality_index) AS actual_aqi
    FROM ({AREA_HOUR_READINGS_SQL}) WHERE air_quality_index BETWEEN 0 AND 500 GROUP BY ALL"""
WEATHER_RECORDS = f"""
    SELECT id, event_time, event_time >= {CUTOFF} AS held_out,
           CASE WHEN label IN ('sunny', 'cloudy', 'rainy', 'storm') THEN label END AS reported
    FROM (SELECT DISTINCT *, {sql.normalise_label('weather_condition')} AS label FROM weather_data)
    WHERE event_time IS NOT NULL"""
EMERGENCY_TICKS = f"""
    SELECT device_id, event_time, bool_or({sql.normalise_label('incident_type')} <> 'none') AS is_incident
    FROM emergency_data WHERE {sql.HAS_TICK_KEY} AND incident_type IS NOT NULL GROUP BY ALL"""
PROFILES = f"""
    SELECT device_id, avg(speed) AS mean_speed, stddev_pop(speed) AS speed_spread,
           avg((speed < 1)::INT) AS stopped_share, avg((speed > 25)::INT) AS fast_share
    FROM {sql.speed_readings('gps_data')} GROUP BY device_id HAVING count(*) >= 10"""

# For each plan: reference SQL for all but the last (prediction) column, and that column's allowed values.
SCORED_ROWS = {
    learning.predict_next_speed: (
        f"FROM ({SPEED_EXAMPLES}) WHERE event_time >= {CUTOFF}",
        pd.Interval(0, 40, "both"),
    ),
    learning.predict_link_time: (
        f"FROM ({CAMERA_MOVES_SQL}) WHERE start_time >= {CUTOFF}",
        pd.Interval(0, 1e6),
    ),
    learning.forecast_air_quality: (
        f"FROM ({AREA_HOURS}) WHERE hour_start >= {CUTOFF}",
        pd.Interval(0, 500, "both"),
    ),
    learning.classify_weather_condition: (
        WEATHER_RECORDS,
        {"sunny", "cloudy", "rainy", "storm"},
    ),
    learning.incident_risk_scores: (
        f"FROM ({EMERGENCY_TICKS}) WHERE event_time >= {CUTOFF}",
        pd.Interval(0, 1, "both"),
    ),
    learning.driving_style_clusters: (PROFILES, range(4)),
}


def named(plan):
    return getattr(plan, "__name__", None)


def run_and_validate_scoring(spark, data_dir, plan):
    """Run a plan, assert that it scores exactly the expected rows with allowed values, and return them."""
    reference_sql, allowed_values = SCORED_ROWS[plan]
    result = plan(spark, data_dir).toArrow()
    assert_same_table(
        result.remove_column(result.num_columns - 1), run_query(data_dir, reference_sql)
    )
    assert all(value in allowed_values for value in result.columns[-1].to_pylist())
    return result.to_pandas()


def scalar(data_dir, query):
    return run_query(data_dir, query)[0][0].as_py()


def test_next_speed_beats_persistence_and_mean_baselines(spark, large_sample_dir):
    scored = run_and_validate_scoring(
        spark, large_sample_dir, learning.predict_next_speed
    )
    mean = scalar(
        large_sample_dir,
        f"SELECT avg(next_speed) FROM ({SPEED_EXAMPLES}) WHERE event_time < {CUTOFF}",
    )
    predictions = (scored.predicted_speed, scored.speed, mean)
    model_error, persistence_error, mean_baseline_error = (
        np.linalg.norm(scored.next_speed - prediction) for prediction in predictions
    )
    assert model_error < persistence_error and model_error <= 0.85 * mean_baseline_error


def test_link_time_beats_median_baseline(spark, large_sample_dir):
    scored = run_and_validate_scoring(
        spark, large_sample_dir, learning.predict_link_time
    )
    median = scalar(
        large_sample_dir,
        f"SELECT median(travel_s) FROM ({CAMERA_MOVES_SQL}) WHERE start_time < {CUTOFF}",
    )
    assert (scored.travel_s - scored.predicted_s).abs().mean() <= 0.95 * (
        scored.travel_s - median
    ).abs().mean()


def test_air_quality_forecast_beats_mean_baseline(spark, large_sample_dir):
    scored = run_and_validate_scoring(
        spark, large_sample_dir, learning.forecast_air_quality
    )
    mean = scalar(
        large_sample_dir,
        f"SELECT avg(actual_aqi) FROM ({AREA_HOURS}) WHERE hour_start < {CUTOFF}",
    )
    assert (scored.actual_aqi - scored.forecast_aqi).abs().mean() <= 0.85 * (
        scored.actual_aqi - mean
    ).abs().mean()


def test_weather_classifier_meets_accuracy_threshold(spark, large_sample_dir):
    scored = run_and_validate_scoring(
        spark, large_sample_dir, learning.classify_weather_condition
    )
    held_out = scored[scored.held_out & scored.reported.notna()]
    assert (held_out.predicted == held_out.reported).mean() >= 0.7


def test_incident_risk_meets_auc_threshold(spark, large_sample_dir):
    scored = run_and_validate_scoring(
        spark, large_sample_dir, learning.incident_risk_scores
    )
    num_positives = scored.is_incident.sum()
    num_negatives = (~scored.is_incident).sum()
    u_statistic = (
        scored.risk.rank()[scored.is_incident].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert u_statistic / (num_positives * num_negatives) >= 0.58


def test_driving_style_clusters_are_compact_and_converged(spark, large_sample_dir):
    scored = run_and_validate_scoring(
        spark, large_sample_dir, learning.driving_style_clusters
    )
    features = scored[list(driving_styles.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(scored.style_no).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert (
        len(centroids) == 4
        and (squared_distances.argmin(axis=1) == scored.style_no).mean() >= 0.98
    )
    assert (
        squared_distances[np.arange(len(scored)), scored.style_no].sum()
        <= 0.6 * scaled_features.size
    )


@pytest.mark.parametrize("plan", SCORED_ROWS, ids=named)
def test_all_rows_are_scored_without_training_data(spark, tmp_path, plan):
    held_out = {
        name: [
            row
            for row in rows
            if row["event_time"] and row["event_time"] >= TRAINING_CUTOFF
        ]
        for name, rows in awkward.tables().items()
        if name.endswith("_data")
    }
    assert (
        len(run_and_validate_scoring(spark, write_tables(tmp_path, **held_out), plan))
        > 0
    )


@pytest.mark.parametrize(
    ("plan", "key"),
    [
        (learning.predict_next_speed, ["device_id", "event_time"]),
        (learning.predict_link_time, ["device_id", "start_time"]),
        (learning.forecast_air_quality, ["area_lat", "area_lon", "hour_start"]),
        (learning.incident_risk_scores, ["device_id", "event_time"]),
    ],
    ids=named,
)
def test_future_data_does_not_leak_into_earlier_predictions(
    spark, awkward_dir, tmp_path, plan, key
):
    as_of = TRAINING_CUTOFF + timedelta(minutes=10)
    overrides = {
        "speed": 7.0,
        "air_quality_index": 7.0,
        "humidity": 7.0,
        "incident_type": "Fire",
    }
    modified_tables = {
        name: [
            row | overrides if row["event_time"] and row["event_time"] > as_of else row
            for row in rows
        ]
        for name, rows in awkward.tables().items()
        if name.endswith("_data")
    }
    runs = (
        run_and_validate_scoring(spark, data_dir, plan)
        for data_dir in (awkward_dir, write_tables(tmp_path, **modified_tables))
    )
    predictions = pd.concat(
        [
            scored[scored[key[-1]] <= as_of].set_index(key).iloc[:, -1]
            for scored in runs
        ],
        axis=1,
    ).dropna()
    assert len(predictions) > 3
    np.testing.assert_allclose(
        predictions.iloc[:, 0], predictions.iloc[:, 1], rtol=1e-6
    )


def test_injected_anomalies_score_highest_with_correct_cause(spark, tmp_path):
    rng = random.Random(1)
    vehicles = []
    gps = []
    weather = []
    for device in range(20):
        for tick in range(30):
            tick_key = {
                "device_id": f"d{device}",
                "event_time": timestamp_at(tick * 30),
            }
            position = {
                "lat_lon": f"[{28.01 + tick * 0.0027 + rng.gauss(0, 2e-5)},77.05]"
            }
            vehicles.append(tick_key | position | {"speed": rng.gauss(10, 0.3)})
            gps.append(tick_key | {"speed": rng.gauss(10, 0.3)})
            weather.append(tick_key | position | {"temperature": rng.gauss(20, 0.5)})
    gps[40]["speed"], weather[100]["temperature"], vehicles[160]["speed"] = (
        25.0,
        33.0,
        -999.0,
    )
    vehicles[239]["lat_lon"] = "[28.9,77.05]"

    data_dir = write_tables(
        tmp_path, vehicle_data=vehicles, gps_data=gps, weather_data=weather[:450]
    )
    scores = (
        learning.sensor_anomaly_scores(spark, data_dir)
        .toPandas()
        .sort_values("anomaly_score")
    )
    causes = dict(zip(scores.device_id[-4:], scores.main_cause[-4:]))
    assert causes == {
        "d1": "speed_gap",
        "d3": "temperature",
        "d5": "sensor_fault",
        "d7": "movement",
    }
    assert (
        len(scores) == 600
        and scores.anomaly_score[:-4].max() < 4 < scores.anomaly_score[-4:].min()
    )


def generate_crossing_tracks(spark, seed):
    """Generate tracks that head north to an intersection at (28.02, 77.02), then go straight or turn east."""
    rng, rows = random.Random(seed), []
    for device in range(40):
        start = rng.uniform(-0.02, -0.015)
        for tick in range(8):
            offset_deg = start + tick * 0.005
            north, east = (
                (0, offset_deg) if offset_deg > 0 and device % 2 else (offset_deg, 0)
            )
            position = (
                28.02 + north + rng.gauss(0, 5e-5),
                77.02 + east + rng.gauss(0, 5e-5),
            )
            rows.append((f"d{device}", timestamp_at(tick * 45), *position))
    rows.append(("d0", timestamp_at(400), 28.3, 77.3))
    return create_df(
        spark,
        "device_id string, event_time timestamp, latitude double, longitude double",
        rows,
    )


def test_road_map_recovers_road_network_and_matches_unseen_tracks(spark):
    segments = road_map.learn_segments(generate_crossing_tracks(spark, seed=1))
    segment_rows = records(segments)
    nodes = {
        segment[endpoint]
        for segment in segment_rows
        for endpoint in ("from_node", "to_node")
    }
    assert len(segment_rows) == len(nodes) - 1
    assert sum(segment["length_m"] for segment in segment_rows) == pytest.approx(
        6400, rel=0.1
    )

    matched = road_map.match_positions(
        generate_crossing_tracks(spark, seed=2), segments
    ).toPandas()
    assert len(matched) == 321 and matched.segment_id.notna().all()
    assert matched.on_road.mean() > 0.95 and matched.offset_m.median() < 10
    assert not matched.on_road[matched.latitude == 28.3].item()


def test_single_high_speed_track_is_fully_matched(spark):
    rows = [
        ("a", timestamp_at(tick * 60), 28 + tick * 0.0162, 77.0) for tick in range(30)
    ]
    track = create_df(
        spark,
        "device_id string, event_time timestamp, latitude double, longitude double",
        rows,
    )
    segments = road_map.learn_segments(track)
    assert [round(segment["length_m"]) for segment in records(segments)] == [901] * 58
    assert road_map.match_positions(track, segments).where("on_road").count() == 30


def test_fit_raises_when_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("kerbflow.models.common.HOPELESS_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        learning.classify_weather_condition(spark, awkward_dir)
