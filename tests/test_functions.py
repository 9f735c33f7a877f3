"""Tests for the date, money and text column functions."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_columns, parse_iso_date, parse_us_date
from tallyhouse.functions.money import average_in_cents, line_revenue
from tallyhouse.functions.text import full_name, normalize_for_matching
from tests.support import create_df, settings


def evaluate_expression(spark, expression, texts):
    return dict(
        create_df(spark, [(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def test_parse_iso_date_uses_exactly_the_first_ten_characters(spark):
    invalid_dates = [
        None,
        "",
        "2023",
        "2023-4-9",
        "2023-04-9 ",
        " 2023-04-09",
        "2023-02-29",
        "0000-00-00",
        "２０２３-04-09",
    ]
    valid_dates = [
        "2023-04-09",
        "2023-04-09T23:59:59Z",
        "2023-04-09 99:99",
        "2023-04-091",
    ]
    expected = dict.fromkeys(invalid_dates) | dict.fromkeys(
        valid_dates, date(2023, 4, 9)
    )
    for ansi_enabled in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert (
                evaluate_expression(spark, parse_iso_date(F.col("text")), expected)
                == expected
            )


def test_parse_us_date_requires_full_string_match(spark):
    invalid_dates = [
        "13/1/2023",
        "2/30/2023",
        "4/9/23",
        "4/9/2023 ",
        "4/9/2023\n",
        "2023-04-09",
        None,
    ]
    expected = dict.fromkeys(invalid_dates) | {
        "4/9/2023": date(2023, 4, 9),
        "02/29/2024": date(2024, 2, 29),
    }
    assert (
        evaluate_expression(spark, parse_us_date(F.col("text")), expected) == expected
    )


def test_derives_calendar_columns_from_timestamp(spark):
    date_col = parse_iso_date(F.expr("TIMESTAMP_NTZ '2023-12-31 23:30:00'"))
    assert spark.range(1).select(*calendar_columns(date_col)).first() == (
        2023,
        12,
        "2023-12",
    )


def test_average_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(3)
    cases = [
        (Decimal("0.03"), 2),
        (Decimal("-0.03"), 2),
        (Decimal("49999.99"), 10**7),
        (Decimal("-49999.99"), 10**7),
    ]
    cases += [
        (Decimal(rng.randint(-(10**15), 10**15)) / 100, rng.randint(1, 8))
        for _ in range(200)
    ]
    df = create_df(
        spark, [*cases, (Decimal(1), 0), (None, 3)], "total decimal(38,2), count long"
    )
    averages = [
        row[0]
        for row in df.select(average_in_cents(F.col("total"), F.col("count"))).collect()
    ]
    assert (
        averages
        == [
            (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for total, count in cases
        ]
        + [None] * 2
    )


def test_revenue_is_exact_at_data_type_limits(spark):
    df = create_df(
        spark,
        [(Decimal("9999999999999999.99"), 2**31 - 1)],
        "price decimal(18,2), quantity int",
    )
    revenue = Decimal("21474836469999999978525163.53")
    assert df.select(
        line_revenue(), average_in_cents(line_revenue(), F.lit(1))
    ).first() == (revenue, revenue)


def test_full_name_skips_null_parts(spark):
    names_df = create_df(
        spark,
        [("A", "B"), ("A", None), (None, None), ("", "B")],
        "first string, last string",
    )
    assert [
        row[0] for row in names_df.select(full_name("first", "last")).collect()
    ] == ["A B", "A", "", " B"]


def test_normalize_for_matching_only_lowercases_and_trims_spaces(spark):
    expected = {
        "  ÅSA Ж ": "åsa ж",
        "\tA": "\ta",
        "A\u030a": "a\u030a",
        "NULL": "null",
        "  ": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, normalize_for_matching("text"), expected) == expected
    )
