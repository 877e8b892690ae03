"""Reports on the hand-written delivery against figures worked out by hand, and on processed layers."""

from __future__ import annotations

import datetime as dt

import pytest

from cardlake.functions.dates import event_time_utc
from cardlake.operators import approx, behavior, cleaning, customers, graph, marts, quality
from cardlake.plans import jobs, layered
from cardlake.session import checkpoint_root
from cardlake.sources.tables import Source
from tests.fixtures import AS_OF, raw_frames


@pytest.fixture(scope="module")
def raw(spark):
    return raw_frames(spark)


@pytest.fixture(scope="module")
def processed(raw):
    return cleaning.clean_transactions(raw[0]), cleaning.clean_users(raw[1]), cleaning.clean_cards(raw[2], as_of=AS_OF)


def test_data_quality_report(raw, processed):
    got = {(r.table_name, r.rule): (r.rows_checked, r.rows_failed) for r in quality.data_quality_report(*raw, *processed).collect()}
    assert got == {
        ("card_txns", "null_id"): (10, 1), ("card_txns", "null_client_id"): (10, 0), ("card_txns", "amount_not_positive"): (10, 2),
        ("card_txns", "bad_date"): (10, 0), ("card_txns", "duplicate_id"): (7, 2),
        ("card_txns", "orphan_client"): (5, 0), ("card_txns", "orphan_card"): (5, 1),
        ("card_holders", "null_id"): (7, 1), ("card_holders", "credit_score_range"): (7, 1), ("card_holders", "age_range"): (7, 1),
        ("card_holders", "bad_birth_month"): (7, 1), ("card_holders", "duplicate_id"): (4, 1),
        ("payment_cards", "null_id"): (4, 0), ("payment_cards", "null_client_id"): (4, 1), ("payment_cards", "bad_expires"): (4, 0),
        ("payment_cards", "duplicate_key"): (3, 0), ("payment_cards", "shared_card_id"): (3, 0),
    }


def test_rejected_rows_and_reconciliation(raw):
    got = sorted(((r.table_name, r.record_id, r.client_id, *r.failed_rules) for r in quality.rejected_rows(*raw).collect()), key=str)
    assert got == sorted([
        ("card_txns", 102, 1, "amount_not_positive"), ("card_txns", 105, 1, "amount_not_positive"), ("card_txns", None, 1, "null_id"),
        ("card_holders", 4, 4, "age_range"), ("card_holders", 5, 5, "credit_score_range"), ("card_holders", None, None, "null_id"),
        ("payment_cards", 30, None, "null_client_id"),
    ], key=str)
    balance = {r.table_name: tuple(r)[1:] for r in quality.row_count_reconciliation(*raw).collect()}
    assert balance == {"card_txns": (10, 5, 3, 2, True), "card_holders": (7, 3, 3, 1, True), "payment_cards": (4, 3, 1, 0, True)}


def test_customer_lifetime_value(processed):
    table = marts.customer_financial_metrics(processed[1], processed[0], processed[2])
    got = {r.client_id: (float(r.lifetime_value), r.active_days, r.value_per_active_month) for r in customers.customer_lifetime_value(table).collect()}
    assert got == {1: (60.0, 57, 30.0), 2: (55.0, 1, 55.0), 3: (7.0, 1, 7.0)}


def test_linked_groups_on_a_long_chain(spark):
    # made-up cards: clients 0-1-2-...-70 share one card each with the next; clients 100 and 101 share two
    cards = [(i, c) for i in range(70) for c in (i, i + 1)] + [(200, 100), (200, 101), (201, 100), (201, 101), (300, 500)]
    none = spark.createDataFrame([], "card_id long, client_id long")
    out = graph.linked_client_groups(spark.createDataFrame(cards, "card_id long, client_id long"), none).collect()
    assert {(r.group_id, r.group_size, r.shared_cards) for r in out} == {(0, 71, 70), (100, 2, 2)} and len(out) == 73


def test_small_merchants_have_exact_client_counts(spark):
    rows = spark.range(20_000).selectExpr("id DIV 10 AS merchant_id", "xxhash64(id) AS client_id")
    assert approx.approx_distinct_clients_per_merchant(rows).where("abs(approx_clients - 10) > 0.5").isEmpty()


def test_sample_takes_the_smallest_hashes_of_each_stratum(spark):
    rows = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, null, if(id % 100 = 1, 'few', 'many')) AS state").cache()
    out = approx.stratified_sample(rows, "state", "id", 0.01)
    assert {r.state: r["count"] for r in out.groupBy("state").count().collect()} == {None: 100, "few": 2, "many": 198}
    assert sorted(out.collect()) == sorted(approx.stratified_sample(rows.repartition(7), "state", "id", 0.01).collect())


def test_heavy_client_outliers(spark):
    rows = spark.range(5000).selectExpr("id AS transaction_id", "if(id < 2500, 1, id) AS client_id", "CAST(if(id = 7, 9000, 10 + id % 5) AS DECIMAL(12,2)) AS amount")
    assert [r.transaction_id for r in behavior.client_amount_outliers(rows).collect()] == [7]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_purchase_times_are_utc_in_any_session(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.createDataFrame([("2020-03-08 02:30:00",), ("n/a",)], "t string").select(event_time_utc("t").cast("long")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [t[0] for t in times] == [int(dt.datetime(2020, 3, 8, 2, 30, tzinfo=dt.timezone.utc).timestamp()), None]


REPORTS = ["customer_financial_metrics", "card_usage_risk_metrics", "merchant_geography_metrics", "city_transaction_metrics", "card_type_spend_metrics",
           "credit_score_by_age", "most_used_card_type", "merchant_repeat_customers", "stale_pin_cards"]


def test_reports_from_raw_and_processed_layers_agree(spark, sf0001, tmp_path, capfd):
    layered.run_layers(spark, sf0001, str(tmp_path), as_of="2024-01-01")
    for name in REPORTS:
        job = getattr(jobs, name)
        made, read = (job(spark, Source(f, kind, as_of="2024-01-01")) for f, kind in ((sf0001, "raw"), (str(tmp_path), "processed")))
        assert sorted(map(str, made.collect())) == sorted(map(str, read.collect())), name
    jobs.city_transaction_metrics(spark, Source(str(tmp_path), "processed")).explain()
    assert "ReadSchema: struct<amount:decimal(12,2),merchant_city:string>" in capfd.readouterr().out
    with pytest.raises(ValueError, match="raw"):
        jobs.card_velocity_alerts(spark, Source(str(tmp_path), "processed"))


def test_order_of_ranked_reports(spark, sf0001):
    for name, key in (("top_cities_by_volume", "total_transactions"), ("city_error_ranking", "error_transactions")):
        values = [r.asDict().get(key) for r in getattr(jobs, name)(spark, sf0001).collect()]
        assert values and None not in values and values == sorted(values, reverse=True), name


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://somewhere:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
