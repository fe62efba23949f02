"""Edge-case tests for the data quality and delivery reports. The corrupt values are synthetic."""

from kerbflow.analytics.delivery import detect_schema_drift
from kerbflow.analytics.quality import profile_columns, validate_locations
from tests.rows import to_multiset, create_df, make_message, records


def test_position_must_be_json_array_of_two_numbers(spark):
    expected = {
        "valid": ["[26.5,73.1]", " [\n-90 ,\t180 ] ", "[1e1,-2.5E-1]", "[0,0.1]"],
        "no_fix": ["[0,0]", "[-0.0,0e5]"],
        "out_of_range": ["[90.000001,0]", "[0,-181]", "[1e999,1]"],
        "missing": ["", None],
        "malformed": [
            " ",
            "[1,2,]",
            "[01,2]",
            "[+1,2]",
            "[.5,2]",
            "[1.,2]",
            "[NaN,2]",
            "[1d,2]",
            '["1",2]',
            "[1,2] x",
        ],
    }
    df = create_df(
        spark,
        "id string, lat_lon string",
        [(verdict, text) for verdict, texts in expected.items() for text in texts],
    )
    for row in records(validate_locations({"feed": df})):
        assert row["verdict"] == row["id"], row
        assert (row["latitude"] is not None) == (row["verdict"] == "valid")


def test_schema_drift_infers_numeric_types_from_json_literals(spark):
    payload = (
        b'{"a": 1, "b": 1.0, "c": 1e2, "d": "1", "e": 1%s, "f": 1%s.0, "g": -0}'
        % (b"0" * 45, b"0" * 20)
    )
    drift = detect_schema_drift(
        create_df(spark, "topic_messages", [make_message("gps_data", 0, payload)])
    ).filter("NOT declared")
    json_types = {row["field_name"]: row["json_kind"] for row in records(drift)}
    assert json_types == dict.fromkeys("aeg", "integer") | dict.fromkeys(
        "bcf", "fraction"
    ) | {"d": "string"}


def test_column_profile_treats_signed_zeros_as_equal_and_includes_empty_feed(spark):
    df = create_df(
        spark,
        "v double",
        [(0.0,), (-0.0,), (0.0,), (float("nan"),), (float("nan"),), (None,)],
    )
    profiles = profile_columns({"full": df, "empty": create_df(spark, "v string", [])})
    assert set(to_multiset(profiles)) == {
        ("full", "v", 6, 1, 2, 3),
        ("empty", "v", 0, 0, 0, 0),
    }
