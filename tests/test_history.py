"""Versions of transactions and closed months, on records made up for the test and at many moments of a delivery."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardlake.operators import cleaning, history
from cardlake.schemas import RAW_TRANSACTIONS, TRANSACTION_COLUMNS
from cardlake.sources.tables import RawTables


def at(text):
    return dt.datetime.fromisoformat(text)


def rec(i, amount, received, date="2020-01-30 09:30:00", errors=None):
    # made-up raw transaction record
    return (i, date, 1, 10, amount, "Chip Transaction", 7, "Boston", "MA", "2134.0", 5411, errors, at(received))


def test_only_changes_make_versions(spark):
    rows = [
        rec(1, "$10.00", "2020-01-30"), rec(1, "10.00", "2020-01-31"), rec(1, "$12.00", "2020-02-01"), rec(1, "$10.00", "2020-02-05"),
        rec(2, "$5.00", "2020-01-30"), rec(2, "$4.00", "2020-01-30"), rec(2, "$-5.00", "2020-02-09"), rec(None, "$1.00", "2020-01-30"),
    ]
    found = history.transaction_versions(spark.createDataFrame(rows * 2, RAW_TRANSACTIONS).repartition(5)).orderBy("transaction_id", "version")
    assert [tuple(r) for r in found.select("transaction_id", "version", "valid_from", "valid_to", "amount").collect()] == [
        (1, 1, at("2020-01-30"), at("2020-02-01"), Decimal("10.00")),
        (1, 2, at("2020-02-01"), at("2020-02-05"), Decimal("12.00")),
        (1, 3, at("2020-02-05"), None, Decimal("10.00")),
        (2, 1, at("2020-01-30"), None, Decimal("4.00")),
    ]


def test_any_past_state_can_be_rebuilt(spark, data_dir):
    raw = RawTables(spark, f"{data_dir}/odd").transactions.cache()
    versions = history.transaction_versions(raw).cache()
    same = [c for c in TRANSACTION_COLUMNS if c != "received_at"]
    moments = raw.select(F.percentile_approx(F.unix_seconds("received_at"), [0.0, 0.2, 0.5, 0.9, 1.0])).first()[0]
    for moment in moments:
        until = F.timestamp_seconds(F.lit(moment))
        known = versions.where((F.col("valid_from") <= until) & (F.col("valid_to").isNull() | (F.col("valid_to") > until))).select(*same)
        batch = cleaning.clean_transactions(raw.where(F.col("received_at") <= until)).select(*same)
        assert known.exceptAll(batch).count() == 0 == batch.exceptAll(known).count()


def test_months_as_they_closed_and_as_they_are(spark):
    march = "2020-03-01 08:00:00"
    rows = [
        rec(1, "$10.00", "2020-01-30"),  # stays
        rec(2, "$20.00", "2020-01-30"), rec(2, "$25.00", "2020-02-03"),  # corrected at the very moment of closing
        rec(3, "$7.00", "2020-02-04"),  # late
        rec(4, "$1.00", "2020-01-30"), rec(4, "$1.00", "2020-02-20", march),  # moved to another month
        rec(5, "$9.00", "2020-01-30", "n/a"),
    ]
    months = history.month_close_restatement(history.transaction_versions(spark.createDataFrame(rows, RAW_TRANSACTIONS))).orderBy("txn_month").collect()
    money = Decimal
    assert [tuple(r) for r in months] == [
        (dt.date(2020, 1, 1), 3, money("31.00"), 3, money("42.00"), 1, 1, money("11.00")),
        (dt.date(2020, 3, 1), 1, money("1.00"), 1, money("1.00"), 0, 0, money("0.00")),
    ]
