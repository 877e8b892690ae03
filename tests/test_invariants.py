"""Invariants of the processed and curated tables on the test tables and the odd copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardlake.operators import marts, quality
from cardlake.plans.jobs import Inputs
from cardlake.sources.tables import RawTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_keys_unique(spark, folder):
    inp = Inputs(spark, folder)
    for df, key in ((inp.transactions(), ["transaction_id"]), (inp.users(), ["client_id"]), (inp.cards(), ["card_id", "client_id"])):
        assert df.groupBy(*key).count().where("count > 1").count() == 0


def test_rows_balance_and_spend_reconciles(spark, folder):
    raw = RawTables(spark, folder)
    balance = quality.row_count_reconciliation(raw.transactions, raw.users, raw.cards).collect()
    assert all(r.balanced for r in balance)
    inp = Inputs(spark, folder)
    t, u, c = inp.transactions(), inp.users(), inp.cards()
    rec = quality.curated_spend_reconciliation(
        t, marts.merchant_geography_metrics(t), marts.customer_financial_metrics(u, t, c), u, c
    ).collect()[0]
    assert rec.merchant_matches and rec.customer_matches


def test_result_independent_of_partitioning(spark, folder):
    def snapshot():
        return sorted(map(tuple, Inputs(spark, folder).transactions().collect()), key=repr)

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_no_sensitive_columns_anywhere(spark, folder):
    raw = RawTables(spark, folder)
    inp = Inputs(spark, folder)
    outputs = [inp.cards(), quality.rejected_rows(raw.transactions, raw.users, raw.cards),
               quality.profile_raw_tables(raw.transactions, raw.users, raw.cards)]
    for df in outputs:
        assert not {"card_number", "cvv"} & set(df.columns)
    profiled = {r.column_name for r in outputs[2].where(F.col("table_name") == "payment_cards").collect()}
    assert not {"card_number", "cvv"} & profiled


def test_rates_in_unit_interval(spark, folder):
    inp = Inputs(spark, folder)
    cards = marts.card_usage_risk_metrics(inp.cards(), inp.transactions())
    assert cards.where((F.col("error_rate") < 0) | (F.col("error_rate") > 1) | F.col("error_rate").isNull()).count() == 0
