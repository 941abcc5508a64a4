import math
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lexwake.functions import geo, numbers, scores, times, tokens
from tests.compare import assert_rows
from tests.samples import create_df


def assert_column_outputs(spark, column_fn, cases):
    """Assert that ``column_fn`` maps each input string in ``cases`` to its expected output."""
    input_df = create_df(spark, [(text,) for text in cases], "text string")
    assert_rows(input_df.select("text", column_fn(F.col("text"))), cases.items())


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configured):
    with configured({"spark.sql.ansi.enabled": request.param}):
        yield


def test_number_parsing(spark, either_ansi_mode):
    valid_cases = {"1.50": 1.5, " 7 ": 7.0, "-.5": -0.5, "1e2": 100.0, "5.": 5.0}
    invalid_inputs = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "-inf",
        "1,5",
        "12d",
        "12f ",
        "87°",
        None,
    ]
    assert_column_outputs(
        spark, numbers.number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_float32_keeps_nan_and_single_precision(spark, either_ansi_mode):
    cases = {"12.3": 12.300000190734863, "NaN": math.nan, "511": 511.0, "abc": None}
    assert_column_outputs(
        spark, lambda text: numbers.parse_float32(text).cast("double"), cases
    )


def test_date_prefix_parsing(spark, either_ansi_mode):
    valid_inputs = [
        "2024-02-29",
        " 2024-02-29 x",
        "2024-02-29T23:59:59-11:00",
        "2024-02-29 99:99",
    ]
    invalid_inputs = [
        "2023-02-29",
        "2024",
        "2024-2-29",
        "2024-02-2 1",
        "2024-02-290",
        "0000-01-01",
        "",
    ]
    cases = dict.fromkeys(valid_inputs, date(2024, 2, 29)) | dict.fromkeys(
        [*invalid_inputs, None]
    )
    assert_column_outputs(spark, times.written_day, cases)


def test_timestamp_parsing(spark, either_ansi_mode):
    # This time falls in the session time zone's DST gap (02:00 to 03:00).
    valid_inputs = [
        "2024-03-10 02:30:00",
        "2024-03-10T02:30:00Z",
        "2024-03-10T04:30:00+02:00",
        "2024-03-09T23:00:00-0330",
        "2024-03-10 02:30",
        "2024-03-10T03:30+01",
        " 2024-03-10 02:30:00.000 ",
    ]
    invalid_inputs = [
        "2024-03-10",
        "2024-3-10 2:30:00",
        "2024-03-10 02:30:0Z",
        "2024-02-30 00:00:00",
        "2024-03-10 24:00:00",
        "0000-00-00 00:00:00",
        "2024-03-10 02:30:00 CET",
        "1709374800",
        "now",
        None,
    ]
    cases = dict.fromkeys(valid_inputs, datetime(2024, 3, 10, 2, 30)) | dict.fromkeys(
        invalid_inputs
    )
    assert_column_outputs(spark, times.instant, cases)


def test_utc_day_returns_utc_date_of_timestamp(spark):
    cases = {
        "2024-03-01T01:00:00+02:00": date(2024, 2, 29),
        "1969-12-31 23:59:59.5": date(1969, 12, 31),
    }
    assert_column_outputs(spark, lambda text: times.utc_day(times.instant(text)), cases)


def test_tokens_split_on_ascii_whitespace_only(spark):
    assert_column_outputs(
        spark,
        tokens.tokens,
        {"": [], " a\t\x0bb  ": ["a", "b"], "a\u00a0b": ["a\u00a0b"]},
    )


def test_term_id_and_weight_parsing(spark, either_ansi_mode):
    assert_column_outputs(
        spark, tokens.term_id, {"07:1": "07", "a": "a", ":1": "", "a:1:2": "a"}
    )
    invalid_cases = dict.fromkeys(["7", "a:", "a:0", "a:-1", "a:x", "a:1e999", "a:1:2"])
    assert_column_outputs(spark, tokens.term_weight, {"a:2.5e-1": 0.25} | invalid_cases)


def test_distance(spark):
    quarter_circumference = math.pi / 2 * geo.EARTH_RADIUS_KM
    cases = [
        (0.0, 0.0, 0.0, 0.0, 0.0),
        (0.0, 0.0, 0.0, 90.0, quarter_circumference),
        (0.0, 8.0, 180.0, -8.0, 2 * quarter_circumference),
        (179.5, 0.0, -179.5, 0.0, geo.KM_PER_DEGREE),
        (None, 0.0, 1.0, 1.0, None),
    ]
    pairs_df = create_df(
        spark, [case[:4] for case in cases], "a double, b double, c double, d double"
    )
    distance = geo.distance_km(
        geo.point(pairs_df.a, pairs_df.b), geo.point(pairs_df.c, pairs_df.d)
    )
    assert_rows(pairs_df.withColumn("km", distance), cases)


def test_cell_ids_round_trip_and_preserve_index_order(spark):
    cells = [(x, y) for x in (-23040, -1, 0, 5) for y in (-11520, -1, 0, 11520)]
    cells_df = create_df(spark, cells, "x int, y int").withColumn(
        "id", geo.cell_id(F.col("x"), F.col("y"))
    )
    assert (
        cells_df.orderBy("id").select(*geo.cell_indexes(F.col("id"))).collect() == cells
    )


def test_chi_square_and_lift_avoid_int64_overflow(spark):
    n_both = 6 * 10**10 + 1
    n_a = 2 * 10**11
    n_b = 3 * 10**11
    n_all = 10**12
    marginal_product = n_a * n_b * (n_all - n_a) * (n_all - n_b)
    expected = Fraction(n_all * (n_all * n_both - n_a * n_b) ** 2, marginal_product)
    count_cols = [F.lit(count) for count in (n_both, n_a, n_b, n_all)]
    row = (
        spark.range(1)
        .select(scores.chi_square(*count_cols), scores.lift(*count_cols))
        .first()
    )
    assert row == pytest.approx(
        (float(expected), n_all * n_both / (n_a * n_b)), rel=1e-12, abs=0
    )
