"""Worked results on a hand-written delivery, in default and compat modes."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from cardlake.operators import cards as card_reports
from cardlake.operators import cleaning, marts, reports
from cardlake.operators import customers as customer_reports
from tests.fixtures import AS_OF, raw_frames


@pytest.fixture(scope="module")
def processed(spark):
    txns, users, cards = raw_frames(spark)
    return {
        compat: (
            cleaning.clean_transactions(txns, compat),
            cleaning.clean_users(users, compat),
            cleaning.clean_cards(cards, compat, AS_OF),
        )
        for compat in (False, True)
    }


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_clean_transactions(processed):
    t, _, _ = processed[False]
    rows = by_key(t, "transaction_id")
    assert sorted(rows) == [100, 101, 103, 104, 106]
    assert rows[100]["zip_code"] == "02134" and rows[101]["zip_code"] == "ONLINE"
    assert rows[100]["merchant_city"] == "BOSTON" and rows[100]["merchant_state"] == "MA"
    assert rows[101]["merchant_state"] == "ONLINE"
    assert rows[106]["amount"] == D("55.00")  # the later, corrected copy wins
    assert rows[103]["use_chip"] == "Yes" and rows[100]["use_chip"] == "No"
    tc, _, _ = processed[True]
    rows_c = by_key(tc, "transaction_id")
    assert sorted(rows_c) == [100, 101, 102, 103, 104, 106]
    assert rows_c[102]["amount"] == D("5.00") and rows_c[100]["zip_code"] == "2134.0"
    assert rows_c[103]["use_chip"] is None and rows_c[100]["use_chip"] == "Yes"


def test_clean_users_and_cards(processed):
    _, u, c = processed[False]
    assert {(r.client_id, r.birth_month_name) for r in u.collect()} == {(1, "JAN"), (2, "DEC"), (3, None)}
    cards = {r.card_id: r for r in c.collect()}
    assert sorted(cards) == [10, 11, 20]
    assert (str(cards[10].expires), cards[10].is_expired, cards[10].has_chip) == ("2020-02-29", True, True)
    assert (str(cards[11].expires), cards[11].is_expired, cards[11].has_chip) == ("2030-12-31", False, False)
    assert (str(cards[20].expires), cards[20].is_expired, cards[20].has_chip) == ("2020-03-31", False, None)
    assert cards[10].card_brand == "VISA" and cards[20].card_type == "DEBIT"
    assert "card_number" not in c.columns and "cvv" not in c.columns


def test_customer_metrics_both_modes(processed):
    t, u, c = processed[False]
    rows = by_key(marts.customer_financial_metrics(u, t, c), "client_id")
    r1 = rows[1]
    assert (r1.total_transactions, r1.total_spent, r1.avg_transaction_value, r1.total_credit_limit, r1.num_cards) == (
        3, D("60.00"), 20.0, D("3000.00"), 2,
    )
    assert r1.card_on_dark_web is True
    assert (rows[2].total_transactions, rows[2].total_spent, rows[2].total_credit_limit) == (1, D("55.00"), D("500.00"))
    assert (rows[3].total_transactions, rows[3].total_spent, rows[3].num_cards, rows[3].total_credit_limit) == (
        1, D("7.00"), 0, None,
    )
    tc, uc, cc = processed[True]
    r1c = by_key(marts.customer_financial_metrics(uc, tc, cc, compat=True), "client_id")[1]
    assert (r1c.total_transactions, r1c.total_spent, r1c.avg_transaction_value, r1c.total_credit_limit) == (
        4, D("130.00"), 16.25, D("12000.00"),
    )


def test_card_metrics_both_modes(processed):
    t, _, c = processed[False]
    rows = by_key(marts.card_usage_risk_metrics(c, t), "card_id")
    assert (rows[10].transaction_count, rows[10].total_spend, rows[10].chip_transactions, rows[10].error_transactions, rows[10].error_rate) == (
        2, D("40.00"), 0, 1, 0.5,
    )
    assert (rows[11].transaction_count, rows[11].chip_transactions, rows[11].error_rate) == (1, 1, 1.0)
    tc, _, cc = processed[True]
    rc = by_key(marts.card_usage_risk_metrics(cc, tc), "card_id")
    assert (rc[10].chip_transactions, rc[11].transaction_count, rc[11].total_spend, rc[11].error_rate) == (2, 2, D("25.00"), 0.5)


def test_unused_card_gets_zero_rate(spark, processed):
    _, _, c = processed[False]
    t = processed[False][0].where("card_id <> 20")
    row = by_key(marts.card_usage_risk_metrics(c, t), "card_id")[20]
    assert (row.transaction_count, row.total_spend, row.error_rate) == (0, None, 0.0)


def test_reports(processed):
    t, u, c = processed[False]
    city = [(r.merchant_city, r.total_transactions) for r in reports.city_transaction_metrics(t).collect()]
    assert city == [("AUSTIN", 2), ("BOSTON", 2), ("ONLINE", 1)]
    assert [(r.card_type, r.total_card_value, r.total_credit_limit) for r in card_reports.card_type_credit_metrics(c).collect()] == [
        ("DEBIT", 2, D("1500.00")), ("CREDIT", 1, D("2000.00")),
    ]
    assert [(r.current_age, r.total_credit_score) for r in customer_reports.credit_score_by_age(u).collect()] == [
        (100, 850), (30, 1000),
    ]
    spend = [(r.card_type, r.transaction_count, r.total_transaction_amount) for r in card_reports.card_type_spend_metrics(c, t).collect()]
    assert spend == [("DEBIT", 3, D("95.00")), ("CREDIT", 1, D("20.00"))]
    tc, _, cc = processed[True]
    spend_c = [(r.card_type, r.transaction_count, r.total_transaction_amount) for r in card_reports.card_type_spend_metrics(cc, tc, compat=True).collect()]
    assert spend_c == [("DEBIT", 5, D("120.00")), ("CREDIT", 4, D("65.00"))]
    expired = [(r.card_id, r.transactions_after_expiry, r.spend_after_expiry) for r in card_reports.expired_card_usage(c, t).collect()]
    assert expired == [(10, 1, D("30.00"))]


def test_empty_input_keeps_schema(spark, processed):
    t, u, c = processed[False]
    empty_t, empty_u, empty_c = t.limit(0), u.limit(0), c.limit(0)
    out = marts.customer_financial_metrics(empty_u, empty_t, empty_c)
    assert out.count() == 0 and out.columns == marts.CUSTOMER_COLUMNS
    assert reports.city_transaction_metrics(empty_t).count() == 0
