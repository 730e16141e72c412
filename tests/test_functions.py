"""Tests for the date, week, name and measure column functions."""

import datetime
import math
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spendlens.functions import dates, measures, names, weeks
from tests.inputs import day, moment


def evaluate(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, function, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, function("value"), cases))) == cases


def test_parses_month_first_dates(spark):
    valid = dict.fromkeys(["10/1/2017", "10-01-17", " 10/01-2017  "], day("2017-10-01"))
    valid |= {
        "2/29/16": day("2016-02-29"),
        "1/2/99": day("2099-01-02"),
        "1/2/00": day("2000-01-02"),
    }
    invalid = [
        "2/29/17",
        "13/1/2017",
        "0/1/2017",
        "1/2/017",
        "1/2/0000",
        "2017-10-01",
        "10/1/17\n",
        "",
        None,
    ]
    assert_maps(spark, dates.parse_month_first, valid | dict.fromkeys(invalid))


def test_parses_year_first_dates(spark):
    valid = dict.fromkeys(["2017-10-01", "2017/10/1", " 20171001 "], day("2017-10-01"))
    invalid = [
        "2017-02-29",
        "20171301",
        "2017101",
        "2017",
        "2017-10",
        "2017-10-01 12:00",
        "10/1/2017",
        "TBD",
        None,
    ]
    assert_maps(spark, dates.parse_year_first, valid | dict.fromkeys(invalid))


def test_strict_date_parsing_allows_nulls_and_raises_on_invalid_input(spark):
    parsed_date = dates.parse_either_order("value", strict=True)
    assert evaluate(spark, parsed_date, ["10/1/17", "20171001", None]) == [
        day("2017-10-01")
    ] * 2 + [None]
    with pytest.raises(SparkRuntimeException, match="Unreadable date: soon"):
        evaluate(spark, parsed_date, ["soon"])


def test_timestamp_parsing_ignores_session_time_zone(spark):
    cases = {
        "1/2/18 12:05 AM": moment("2018-01-02T00:05"),
        "1/2/18 12:05 PM": moment("2018-01-02T12:05"),
        "11/13/17 9:58 PM": moment("2017-11-13T21:58"),
        # This local time does not exist in the test session's time zone (DST gap).
        "9/24/17 2:30 AM": moment("2017-09-24T02:30"),
    }
    assert_maps(
        spark,
        dates.parse_clock_time,
        cases | dict.fromkeys(["1/2/18 13:00 PM", "2/30/18 1:00 AM", "", None]),
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.dates(day("1900-01-01"), day("2200-01-01")), min_size=30))
def test_weeks_contain_their_dates_and_are_contiguous(spark, days):
    days += [
        day(text)
        for text in (
            "2016-12-30",
            "2016-12-31",
            "2017-01-01",
            "2017-10-01",
            "2017-12-31",
        )
    ]
    df = (
        spark.createDataFrame([(value,) for value in days], "day date")
        .withColumns(weeks.week_of("day"))
        .withColumns(weeks.week_dates())
        .withColumn(
            "next_start",
            weeks.week_start(**weeks.week_index_to_columns(weeks.week_index() + 1)),
        )
        .withColumn("iso", F.struct(*weeks.iso_week_of("day").values()))
    )
    for row in df.collect():
        assert (row.week_year, row.week) == (
            row.day.year,
            math.ceil(row.day.timetuple().tm_yday / 7),
        )
        assert (
            row.start_date <= row.day <= row.end_date
            and row.end_date.year == row.week_year
        )
        assert row.next_start == row.end_date + datetime.timedelta(1)
        assert tuple(row.iso) == row.day.isocalendar()[:2]


def test_iso_week_spans_monday_to_sunday(spark):
    days = [
        day("2015-12-20") + datetime.timedelta(offset) for offset in range(0, 2200, 3)
    ]
    df = spark.createDataFrame([(value,) for value in days], "day date").withColumns(
        weeks.ISO_WEEKS.of("day")
    )
    for row in df.withColumns(weeks.ISO_WEEKS.dates()).collect():
        monday = row.day - datetime.timedelta(row.day.weekday())
        assert (row.start_date, row.end_date) == (
            monday,
            monday + datetime.timedelta(6),
        )


def test_code_is_first_six_code_points_without_normalization(spark):
    cases = {
        "ABCDEFG": "ABCDEF",
        " abcdef": " abcde",
        "AB": "AB",
        "😀" * 7: "😀" * 6,
        "": "",
        None: None,
    }
    assert_maps(spark, names.code_of, cases)


def test_name_normalization_changes_case_of_ascii_only(spark):
    assert_maps(spark, names.fold_case, {"  MÉDIA İ\t ": "mÉdia İ\t"})
    assert_maps(spark, names.plain_form, {"Média, Inc. 2 ß": "MDIAINC2"})


def test_number_parsing_accepts_only_plain_numeric_strings(spark):
    invalid_counts = dict.fromkeys(["+1", " 1", "1.0", "9" * 20, "NA"])
    assert_maps(spark, measures.parse_count, {"-12": -12, "007": 7} | invalid_counts)
    assert_maps(
        spark,
        measures.parse_decimal,
        {"-1.50": -1.5} | dict.fromkeys(["1e3", "NaN", "1,200", "1d", "--", ""]),
    )


def test_ratio_is_zero_for_zero_divisor_and_null_for_null_divisor(spark):
    assert evaluate(
        spark, measures.ratio_or_zero(F.lit(3), "value"), [2, 0, None], "int"
    ) == [1.5, 0.0, None]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2], 0.3),
        ([10.1, 20.2, -30.3], 0.0),
        ([None], None),
        ([1e30, None], 1e30),
    ],
)
def test_money_sum(spark, amounts, total):
    assert evaluate(spark, measures.money_sum("value"), amounts, "double") == [total]


def test_money_sum_is_independent_of_partitioning(spark):
    rng = Random(1)
    values = [(rng.uniform(-1, 1) * 10 ** rng.randrange(7),) for _ in range(5000)]
    amounts = spark.createDataFrame(values, "x double")
    assert (
        len(
            {
                amounts.repartition(count).agg(measures.money_sum("x")).first()[0]
                for count in (1, 3, 16)
            }
        )
        == 1
    )
