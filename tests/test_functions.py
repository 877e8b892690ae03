"""Edge cases of the column functions, under ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlake.functions import (
    chip_usage,
    expiry_flag,
    month_end,
    month_name,
    month_start,
    parse_money,
    parse_yes_no,
    postal_code,
)
from cardlake.functions.dates import parse_event_date


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def values(spark, items, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_money_default(spark, ansi):
    got = values(
        spark,
        ["$1,234.50", "$1.005", "$0.004", "$-7.50", "-$7.50", "($7.50)", "n/a", "1.2.3", "$10000000000", None, "$.50"],
        parse_money,
    )
    assert got == [
        Decimal("1234.50"), Decimal("1.01"), Decimal("0.00"), Decimal("-7.50"), Decimal("-7.50"),
        Decimal("-7.50"), None, None, None, None, Decimal("0.50"),
    ]


def test_money_reads_its_text_once_for_each_sign(spark, ansi):
    texts = spark.createDataFrame([("$5.",), ("-",), (".",), ("",), ("00000000012.50",), ("9999999999.99",)], "v string")
    positive = texts.select(parse_money("v").alias("amount")).where("amount > 0")
    condition = positive._jdf.queryExecution().optimizedPlan().toString().split("Filter")[-1].split("\n")[0]
    assert condition.count("regexp_replace") <= 2
    assert [r[0] for r in positive.collect()] == [Decimal("5.00"), Decimal("9999999999.99")]


def test_event_date_takes_one_format_only(spark, ansi):
    texts = ["2020-02-29 23:59:59", "2020-02-30 10:00:00", "2020-01-05 24:00:00", "2020-01-05T10:00:00", "2020-01-05", "2020-1-5 1:00:00", "2020-01-05 10:00:00\n", "n/a", None]
    assert values(spark, texts, parse_event_date) == [dt.date(2020, 2, 29), *[None] * 8]
    plan = spark.range(1).select(parse_event_date(F.col("id").cast("string")))._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan.lower()  # a formatter for each row is slow


def test_money_compat_drops_sign(spark, ansi):
    got = values(spark, ["$-7.50", "-$7.50", "($7.50)", "n/a", "$1,603.30"], lambda c: parse_money(c, compat=True))
    assert got == [Decimal("7.50"), Decimal("7.50"), Decimal("7.50"), None, Decimal("1603.30")]


def test_postal_code(spark, ansi):
    got = values(spark, ["2134.0", "02134", "123456", "K1A 0B1", None, "7.0"], postal_code)
    assert got == ["02134", "02134", "123456", "K1A 0B1", "ONLINE", "00007"]
    assert values(spark, ["2134.0", None], lambda c: postal_code(c, compat=True)) == ["2134.0", "ONLINE"]


def test_chip_usage_modes(spark, ansi):
    labels = ["Chip Transaction", "swipe transaction", "Online Transaction", "null", None, " Chip Transaction"]
    assert values(spark, labels, chip_usage) == ["Yes", "No", "No", None, None, None]
    assert values(spark, labels, lambda c: chip_usage(c, compat=True)) == [None, "Yes", "Yes", "No", None, None]


def test_yes_no(spark, ansi):
    assert values(spark, ["YES", "yes", "No", "unknown", " yes", "1", None], parse_yes_no) == [
        True, True, False, None, None, None, None,
    ]


def test_card_months(spark, ansi):
    items = ["02/2024", "2/2024", "13/2024", "02/24", None]
    assert values(spark, items, month_end) == [dt.date(2024, 2, 29), None, None, None, None]
    assert values(spark, items, month_start) == [dt.date(2024, 2, 1), None, None, None, None]


def test_expiry_flag(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 31),), (dt.date(2020, 3, 30),), (None,)], "d date")
    got = [r[0] for r in df.select(expiry_flag("d", "2020-03-31")).collect()]
    assert got == [False, True, False]


def test_month_name(spark, ansi):
    df = spark.createDataFrame([(1,), (12,), (13,), (0,), (None,)], "m int")
    assert [r[0] for r in df.select(month_name("m")).collect()] == ["JAN", "DEC", None, None, None]
