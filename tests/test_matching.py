"""Refunds, wide rows and merchants, worked out by hand on records made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlake.operators import behavior, cleaning, matching, merchants
from cardlake.schemas import RAW_CARDS, RAW_TRANSACTIONS, RAW_USERS

RECEIVED = dt.datetime(2021, 1, 1)


def rec(i, amount, day, card=10, merchant=7, client=1, city="Boston", state="MA", mcc=5411):
    return (i, f"{day} 09:30:00", client, card, amount, "Chip Transaction", merchant, city, state, "2134.0", mcc, None, RECEIVED)


def refunds_of(spark, rows):
    raw = spark.createDataFrame(rows, RAW_TRANSACTIONS).repartition(4)
    purchases = cleaning.clean_transactions(raw)
    found = matching.refund_matching(matching.clean_refunds(raw, purchases), purchases)
    return {r["transaction_id"]: (r["purchase_id"], r["purchase_amount"], r["days_to_refund"]) for r in found.collect()}


def test_latest_sufficient_purchase(spark):
    rows = [
        rec(1, "$50.00", "2020-01-10"), rec(2, "$90.00", "2020-01-20"), rec(3, "$30.00", "2020-03-05"), rec(4, "$30.00", "2020-03-05"),
        rec(5, "$99.00", "2020-03-09"), rec(6, "$40.00", "2020-03-05", merchant=None), rec(7, "$500.00", "2020-03-05", card=11),
        rec(20, "$-30.00", "2020-03-05"),  # the same day, the larger id
        rec(21, "$-30.01", "2020-03-08"),  # nothing large enough in March before the 9th
        rec(22, "$-50.00", "2020-01-19"), rec(23, "$-90.00", "2020-12-31"), rec(24, "$-99.01", "2020-12-31"), rec(25, "$-1.00", "2020-01-09"),
        rec(26, "$-1.00", "2020-03-09", card=None), rec(27, "$-1.00", "2020-03-09", merchant=None), rec(3, "$-30.00", "2020-03-09"),
    ]
    money = Decimal
    assert refunds_of(spark, rows) == {
        20: (4, money("30.00"), 0), 21: (2, money("90.00"), 48), 22: (1, money("50.00"), 9), 23: (5, money("99.00"), 297),
        24: (None, None, None), 25: (None, None, None), 26: (None, None, None), 27: (None, None, None),
    }
    assert refunds_of(spark, rows[:1]) == {}


def test_own_card_before_others(spark):
    rows = [rec(1, "$1.00", "2020-01-01"), rec(2, "$1.00", "2020-01-01", client=3), rec(3, "$1.00", "2020-01-01", card=None), rec(4, "$1.00", "2020-01-01", card=99, client=9, mcc=1)]
    card = lambda client, brand: (10, client, brand, "Debit", "0000000000000010", "02/2020", "010", "YES", 1, "$1,000", "01/2015", 2015, "No")
    cards = cleaning.clean_cards(spark.createDataFrame([card(5, "Amex"), card(2, "Visa"), card(1, "Mastercard")], RAW_CARDS))
    user = (1, 30, 65, 1990, 1, "Female", "1 Elm St", 42.3, -71.0, "$20,000", "$50,000", "$10,000", 700, 2)
    codes = spark.createDataFrame([(5411, "Grocery", "food")], "mcc int, description string, category_group string")
    purchases = cleaning.clean_transactions(spark.createDataFrame(rows, RAW_TRANSACTIONS))
    wide = matching.enriched_transactions(purchases, cleaning.clean_users(spark.createDataFrame([user], RAW_USERS)), cards, codes)
    assert [tuple(r) for r in wide.orderBy("transaction_id").select("card_brand", "card_match", "current_age", "description").collect()] == [
        ("MASTERCARD", "own", 30, "Grocery"), ("MASTERCARD", "other client", None, "Grocery"), (None, "none", 30, "Grocery"), (None, "none", None, None),
    ]


def test_usual_values_and_exposed_cards(spark):
    rows = [rec(i, "$1.00", "2020-01-01", card=i % 3, city=city, mcc=mcc) for i, (city, mcc) in enumerate([("b", 2), ("a ", None), ("A", None), ("B", 1), (None, None)], 1)]
    rows += [rec(9, "$1.00", "2020-01-01", card=2, merchant=8), rec(10, "$1.00", "2020-01-01", card=77, merchant=9)]
    purchases = cleaning.clean_transactions(spark.createDataFrame(rows, RAW_TRANSACTIONS))
    codes = spark.createDataFrame([(1, "One", "food")], "mcc int, description string, category_group string")
    usual = merchants.merchant_directory(purchases, codes).where("merchant_id = 7").first()
    assert (usual["merchant_city"], usual["mcc"], usual["description"], usual["transactions"]) == ("A", 1, "One", 5)
    cards = spark.createDataFrame([(0, False), (1, None), (2, True), (2, False)], "card_id long, card_on_dark_web boolean")
    found = {r["merchant_id"]: tuple(r)[1:] for r in merchants.common_purchase_points(purchases, cards).collect()}
    assert found == {7: (3, 1, pytest.approx(1 / 3), pytest.approx(1.0)), 8: (1, 1, 1.0, pytest.approx(3.0))}
    assert {r["lift"] for r in merchants.common_purchase_points(purchases, cards.where("card_id < 2")).collect()} == {None}


def test_travel_between_states(spark):
    use = lambda i, time, state: (i, f"2020-01-01 {time}", 1, 10, "$1.00", "Chip Transaction", 7, "x", state, None, 5411, None, RECEIVED)
    rows = [use(1, "23:00:00", "MA"), use(2, "08:00:00", "ma "), use(3, "10:00:00", "TX"), use(4, "10:30:00", None), use(5, "12:00:01", "MA"), use(6, "12:00:01", "NY")]
    purchases = cleaning.clean_transactions(spark.createDataFrame(rows, RAW_TRANSACTIONS), keep_raw=("date",))
    alerts = behavior.impossible_travel_alerts(purchases).orderBy("transaction_id")
    assert [tuple(r) for r in alerts.collect()] == [(3, 10, "TX", 2, "MA", 7200), (6, 10, "NY", 5, "MA", 0)]
    assert behavior.impossible_travel_alerts(purchases.where(F.lit(False))).count() == 0
