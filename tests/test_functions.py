import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN
from tripflow.functions import geo, metrics, numeric, temporal, text
from tripflow.functions.hashing import row_hash
from tripflow.operators.lookups import create_local_df


def assert_function_outputs(
    spark, function, expected: dict, input_type: str = "string"
) -> None:
    df = create_local_df(spark, zip(expected), f"x {input_type}")
    actual = [row[0] for row in df.select(function(F.col("x"))).collect()]
    assert dict(zip(expected, actual)) == expected


def evaluate(spark, *columns) -> tuple:
    return tuple(spark.range(1).select(*columns).first())


def test_distances_between_known_points(spark):
    start = geo.literal_point(40.758, -73.9855)
    end = geo.literal_point(40.7527, -73.9772)
    airport = geo.literal_point(40.6413, -73.7781)
    distances = geo.haversine_miles(start, end), geo.manhattan_miles(start, end)
    actual = evaluate(spark, *distances, geo.haversine_miles(start, airport))
    assert actual == pytest.approx((0.568170, 0.800596, 13.529500), abs=1e-6)


def test_distance_is_finite_for_any_finite_points(spark):
    point = geo.literal_point(40.1, -73.0)
    antipode = geo.literal_point(-40.1, 107.0)
    low = geo.literal_point(-1.7e308, -1.7e308)
    high = geo.literal_point(1.7e308, 1.7e308)
    pairs = (point, point), (point, antipode), (low, high)
    same_point_miles, antipodal_miles, extreme_miles = evaluate(
        spark, *(geo.haversine_miles(*pair) for pair in pairs)
    )
    assert same_point_miles == 0
    assert antipodal_miles == pytest.approx(math.pi * geo.EARTH_RADIUS_MILES)
    assert math.isfinite(extreme_miles)


def test_bearing_is_measured_clockwise_from_north(spark):
    destinations = [(1, 0), (0, 1), (-1, 0), (0, -1), (0, 0), (1, -1e-17)]
    origin = geo.literal_point(0, 0)
    actual = evaluate(
        spark,
        *(
            geo.bearing_degrees(origin, geo.literal_point(*point))
            for point in destinations
        ),
    )
    assert actual == pytest.approx((0, 90, 180, 270, 0, 0))


def test_grid_cells_round_down(spark):
    assert evaluate(spark, *geo.grid_cell(geo.literal_point(40.759, -73.981))) == (
        4075,
        -7399,
    )


def test_parse_meter_time_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        *(
            "2023-02-29 10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 10:00:60",
            "",
            None,
        ),
        *(
            "0000-01-01 00:00:00",
            "2024-01-01T10:00:00",
            "2024-1-01 10:00:00",
            "2024-01-01",
        ),
        *("2024-01-01 10:00:00\n", " 2024-01-01 10:00:00", "2024-01-01 10:00:00.5"),
    ]
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert_function_outputs(
        spark, temporal.parse_meter_time, valid | dict.fromkeys(invalid)
    )


def test_parse_iso_time_drops_fractional_seconds_and_timezone(spark):
    suffixes = ("", "Z", ".999999999", "+05:30", ".5-08:00")
    valid = [
        f"2024-03-10{separator}02:30:00{suffix}"
        for separator in "T "
        for suffix in suffixes
    ]
    invalid = [
        "2024-03-10",
        "2024-03-10T02:30",
        "2024-02-30T02:30:00",
        "2024-03-10T02:30:00+5",
    ]
    expected = dict.fromkeys(valid, datetime(2024, 3, 10, 2, 30)) | dict.fromkeys(
        invalid
    )
    assert_function_outputs(spark, temporal.parse_iso_time, expected)


def test_timestamp_in_dst_gap_preserves_wall_clock_time(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert_function_outputs(
        spark,
        temporal.format_iso_time,
        {dst_gap_time: "2024-03-10T02:30:00"},
        "timestamp_ntz",
    )
    assert_function_outputs(
        spark, temporal.week_start, {dst_gap_time: date(2024, 3, 4)}, "timestamp_ntz"
    )


def test_integers_are_parsed_without_rounding(spark):
    max_int64 = 2**63 - 1
    valid = {
        "2": 2,
        "+1": 1,
        "-0": 0,
        "007": 7,
        "2.0": 2,
        "2.": 2,
        "1.2e3": 1200,
        "1200e-2": 12,
    }
    extreme = {
        "0e999999999999": 0,
        f"{max_int64}.0": max_int64,
        str(-max_int64 - 1): -max_int64 - 1,
    }
    invalid = [
        *(
            "1.5",
            ".5",
            "1e-400",
            "2." + "0" * 50 + "1",
            "1e-999999999",
            "1e999999999",
            "1e19",
        ),
        *(
            str(max_int64 + 1),
            f"{max_int64 + 1}.0",
            "two",
            "nan",
            "",
            ".",
            "e1",
            "0x1",
            "1_0",
            "２",
        ),
    ]
    assert_function_outputs(
        spark, numeric.parse_whole, valid | extreme | dict.fromkeys(invalid)
    )


def test_doubles_must_be_finite_decimals(spark):
    invalid = ["nan", "inf", "Infinity", "1e999", "1d", "1f", "1,5", " 1", "1\n", ""]
    valid = {"-73.98": -73.98, ".5": 0.5, "5.": 5.0, "+1E2": 100.0, "1e-999": 0.0}
    assert_function_outputs(spark, numeric.parse_double, valid | dict.fromkeys(invalid))


def test_null_nan_and_infinity_fail_range_and_finite_checks(spark):
    expected = {0.0: True, 1.0: True, NAN: False, INF: False, -INF: False, None: False}
    assert_function_outputs(
        spark, lambda x: numeric.in_range(x, (0, 1)), expected, "double"
    )
    assert_function_outputs(spark, numeric.is_finite, expected, "double")


def test_round_fast_preserves_very_large_values(spark):
    expected = {1.23456749: 1.234567, -1.23456751: -1.234568, 1e308: 1e308, None: None}
    assert_function_outputs(
        spark, lambda _: numeric.round_fast("x", 6), expected, "double"
    )


def test_strip_removes_unicode_whitespace(spark):
    assert_function_outputs(
        spark,
        text.strip,
        {"\u00a0\t a \n b\u2003\r\n": "a \n b", " ": "", "": "", None: None},
    )


def test_row_hash_distinguishes_nulls_empty_strings_and_column_positions(spark):
    rows = [(None, "a"), ("a", None), ("", "a"), ("a", "")]
    hashes_df = create_local_df(spark, rows, "a string, b string").select(
        row_hash(map(F.col, "ab"))
    )
    assert hashes_df.distinct().count() == len(rows)


def test_error_aggregates(spark):
    errors_df = create_local_df(spark, [(2.0,), (-2.0,), (3.0,)], "e double")
    result_df = errors_df.agg(
        metrics.mean_absolute(F.col("e")), metrics.root_mean_square(F.col("e"))
    )
    assert tuple(result_df.first()) == pytest.approx((7 / 3, math.sqrt(17 / 3)))


def test_metrics_clip_negative_seconds_and_return_null_r2_for_constant_durations(spark):
    df = create_local_df(
        spark, [(-1.0, 100), (math.log1p(100), 100)], "p double, seconds bigint"
    )
    actual = df.agg(*metrics.duration_metrics(F.col("p"), F.col("seconds"))).first()
    assert actual.mae_sec == pytest.approx(50)
    assert actual.rmsle == pytest.approx((1 + math.log1p(100)) / math.sqrt(2))
    assert actual.r2 is None
