"""Incremental load semantics: first arrival wins, restarts and replays change nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.operators import cleaning, marts
from cardlake.schemas import RAW_CARDS, RAW_TRANSACTIONS, RAW_USERS
from cardlake.sources.tables import RawTables
from cardlake.streaming import derived, runs
from cardlake.streaming.incremental import STORED_SCHEMA, IncrementalTransactionLoad, id_ranges, read_loads, read_processed, start_incremental_load


def rec(i, amount, received, city="Boston", errors=None):
    # made-up raw transaction record
    return (i, "2020-01-05 09:30:00", 1, 10, amount, "Chip Transaction", 7, city, "MA", "2134.0", 5411, errors,
            dt.datetime.fromisoformat(received))


def land(spark, folder, rows, files=4):
    spark.createDataFrame(rows, RAW_TRANSACTIONS).repartition(files).write.mode("append").parquet(folder)


def test_first_arrival_wins_and_restart_is_idempotent(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "lake")
    land(spark, landing, [rec(1, "$10.00", "2020-01-05 10:00:00"), rec(2, "$-3.00", "2020-01-05 10:00:00")])
    land(spark, landing, [rec(1, "$12.00", "2020-01-09 10:00:00"), rec(3, "$5.00", "2020-01-09 10:00:00")])
    first = {r.transaction_id: r.amount for r in runs.load_transactions(spark, landing, out).collect()}
    assert first == {1: Decimal("10.00"), 3: Decimal("5.00")}
    again = {r.transaction_id: r.amount for r in runs.load_transactions(spark, landing, out).collect()}
    assert again == first
    land(spark, landing, [rec(3, "$6.00", "2020-01-10 10:00:00"), rec(4, "$1.00", "2020-01-10 10:00:00")])
    third = runs.load_transactions(spark, landing, out)
    assert {r.transaction_id: r.amount for r in third.collect()} == {**first, 4: Decimal("1.00")}
    assert third.groupBy("transaction_id").count().where("count > 1").count() == 0


def test_replayed_batch_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "processed")
    handler = IncrementalTransactionLoad(table)
    b0 = spark.createDataFrame([rec(1, "$10.00", "2020-01-05 10:00:00")], RAW_TRANSACTIONS)
    b1 = spark.createDataFrame([rec(1, "$11.00", "2020-01-06 10:00:00"), rec(2, "$2.00", "2020-01-06 10:00:00")], RAW_TRANSACTIONS)
    handler.store(b0, "a-0")
    handler.store(b1, "a-1")
    before = sorted(map(tuple, read_processed(spark, table).collect()))
    handler.store(b1, "a-1")
    handler.store(b0, "a-0")
    handler.store(b1.unionByName(b0), "b-0")
    assert sorted(map(tuple, read_processed(spark, table).collect())) == before
    assert [r.transaction_id for r in read_processed(spark, table).orderBy("transaction_id").collect()] == [1, 2]


def test_city_totals_follow_the_stream(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "lake")
    land(spark, landing, [rec(1, "$10.00", "2020-01-05 10:00:00", " boston "), rec(2, "$4.00", "2020-01-05 10:00:00", "Austin")])
    first = {r.merchant_city: (r.total_transactions, r.total_spent) for r in runs.city_running_totals(spark, landing, out).collect()}
    assert first == {"BOSTON": (1, Decimal("10.00")), "AUSTIN": (1, Decimal("4.00"))}
    land(spark, landing, [rec(1, "$99.00", "2020-01-07 10:00:00"), rec(3, "$1.00", "2020-01-07 10:00:00", "BOSTON")])
    second = {r.merchant_city: (r.total_transactions, r.total_spent) for r in runs.city_running_totals(spark, landing, out).collect()}
    assert second == {"BOSTON": (2, Decimal("11.00")), "AUSTIN": (1, Decimal("4.00"))}


def test_replay_with_a_new_checkpoint_keeps_every_row(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "processed")
    for i in (1, 2, 3):
        land(spark, landing, [rec(i, f"${i}.00", f"2020-01-0{i} 10:00:00")], files=1)
    for name, files in (("one", 1), ("two", 2)):
        start_incremental_load(spark, landing, table, str(tmp_path / name), max_files_per_trigger=files).awaitTermination()
        assert sorted(r.transaction_id for r in read_processed(spark, table).collect()) == [1, 2, 3]


def batch_equivalent(spark, out, users, cards):
    txns = read_loads(spark, f"{out}/processed/transactions")
    return {
        "cities": txns.where("merchant_city IS NOT NULL").groupBy("merchant_city").agg(F.count("*"), F.sum("amount")),
        "errors": txns.where("has_error").groupBy("card_id", "transaction_date").agg(F.count("*").alias("n"), F.min("transaction_id")).where("n >= 3"),
        "hours": txns.groupBy("merchant_id", F.date_trunc("hour", "event_time")).agg(F.count("*"), F.sum("amount")),
        "customers": marts.customer_financial_metrics(users, txns, cards),
    }


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_derived_tables_equal_the_batch_result_through_retries_and_restarts(spark, sf0001, tmp_path):
    raw = RawTables(spark, sf0001)
    users, cards = cleaning.clean_users(raw.users), cleaning.clean_cards(raw.cards)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "lake")

    def derived_tables():
        return {
            "cities": runs.city_running_totals(spark, landing, out),
            "errors": runs.card_error_alerts(spark, landing, out).select("card_id", "alert_date", "error_transactions", "first_error_id"),
            "hours": runs.hourly_merchant_volume(spark, landing, out).select("merchant_id", "window_start", "transactions", "spend"),
            "customers": runs.upsert_customer_metrics(spark, landing, out, users, cards),
        }

    for day in (1, 2):
        errors = "Bad PIN" if day == 1 else "Bad CVV"
        land(spark, landing, [rec(100 * day + i, f"${i}.50", f"2020-01-0{4 + day} 1{i % 10}:00:00", f"City {i % 3}", errors if i % 2 else None) for i in range(1, 9 - 4 * (day == 1))])
        got = derived_tables()
        want = batch_equivalent(spark, out, users, cards)
        assert all(rows(got[name]) == rows(want[name]) for name in want)
        # A retried load writes the same rows to new files.
        path = f"{out}/processed/transactions"
        for load in [r[0] for r in read_loads(spark, path).select("load").distinct().collect()]:
            kept = spark.createDataFrame(read_loads(spark, path).where(F.col("load") == load).drop("load").collect(), T.StructType(STORED_SCHEMA.fields[:-1]))
            kept.repartition(3).write.mode("overwrite").parquet(f"{path}/load={load}")
        assert all(rows(table) == rows(want[name]) for name, table in derived_tables().items())
    alerts = spark.read.parquet(f"{out}/derived/card_alerts_3")
    assert alerts.count() == 1 == alerts.select("card_id", "alert_date").distinct().count()


def test_late_records_and_closed_hours(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "lake")
    land(spark, landing, [rec(1, "$1.00", "2020-01-05 10:00:00"), rec(2, "$2.00", "2020-01-07 10:00:00"), rec(3, "$4.00", "2020-01-07 10:00:01")])
    (hour,) = runs.hourly_merchant_volume(spark, landing, out).collect()
    assert (hour["transactions"], hour["spend"]) == (2, Decimal("3.00"))
    closed = spark.read.parquet(f"{out}/derived/closed_merchant_hours")
    assert closed.count() == 1
    runs.hourly_merchant_volume(spark, landing, out)
    assert spark.read.parquet(f"{out}/derived/closed_merchant_hours").count() == 1


def test_ranges_hold_all_ids_and_leave_out_wide_gaps(spark):
    ids = [*range(1000, 1100), 5, 7, 10**12, -(2**63), 2**63 - 1]
    assert id_ranges(spark.createDataFrame([(i,) for i in ids], "id long"), most=3) == [(-(2**63), -(2**63)), (5, 10**12), (2**63 - 1, 2**63 - 1)]
    near = id_ranges(spark.createDataFrame([(i,) for i in ids[:102]], "id long"))
    assert near[0] == (5, 5) and near[1] == (7, 7) and near[-1][1] == 1099
    assert id_ranges(spark.createDataFrame([], "id long")) == []


def test_ids_without_wide_gaps_are_one_range(spark):
    ids = spark.range(0, 300_000, 3).union(spark.range(10**9, 10**9 + 300_000, 3))
    assert id_ranges(ids) == [(0, 299_997), (10**9, 10**9 + 299_997)]
    assert id_ranges(spark.range(0, 300_000, 3)) == [(0, 299_997)]
    assert id_ranges(spark.createDataFrame([(None,), (4,)], "id long")) == [(4, 4)]


def test_refresh_with_nothing_new_reads_no_transactions(spark, tmp_path, monkeypatch):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "lake")
    land(spark, landing, [rec(1, "$10.00", "2020-01-05 10:00:00")])  # no errors, so the alerts stay empty
    assert runs.card_error_alerts(spark, landing, out).count() == 0
    monkeypatch.setattr(derived, "read_loads", lambda *_: 1 / 0)
    assert runs.card_error_alerts(spark, landing, out).count() == 0


def test_only_customers_of_new_loads_are_replaced(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "lake")
    user = lambda i: (i, 30, 65, 1990, 1, "Female", "1 Elm St", 42.3, -71.0, "$20,000", "$50,000", "$10,000", 700, 2)
    users = cleaning.clean_users(spark.createDataFrame([user(i) for i in range(1, 30)], RAW_USERS))
    cards = cleaning.clean_cards(spark.createDataFrame([], RAW_CARDS))
    land(spark, landing, [rec(1, "$10.00", "2020-01-05 10:00:00")])
    runs.upsert_customer_metrics(spark, landing, out, users, cards)
    files = set(spark.read.parquet(f"{out}/derived/customer_financial_metrics").inputFiles())
    land(spark, landing, [rec(2, "$5.00", "2020-01-06 10:00:00")])
    table = runs.upsert_customer_metrics(spark, landing, out, users, cards)
    assert len(files - set(table.inputFiles())) == 1 and table.count() == 29
    assert table.where("client_id = 1").first()["total_spent"] == Decimal("15.00")


def test_curated_tables_follow_the_loads_and_read_only_new_ones(spark, tmp_path, monkeypatch):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "lake")
    user = (1, 30, 65, 1990, 1, "Female", "1 Elm St", 42.3, -71.0, "$20,000", "$50,000", "$10,000", 700, 2)  # made-up card holder
    users = cleaning.clean_users(spark.createDataFrame([user], RAW_USERS))
    cards = cleaning.clean_cards(spark.createDataFrame([], RAW_CARDS))
    for day, errors in ((5, None), (6, "Bad PIN")):
        land(spark, landing, [rec(day, "$10.00", f"2020-01-0{day} 10:00:00", errors=errors), rec(day + 10, "$2.50", f"2020-01-0{day} 10:00:00", city=None)])
        txns = runs.incremental_transaction_load(spark, landing, out, users, cards)
    expected = {
        "customer_financial_metrics": marts.customer_financial_metrics(users, txns, cards),
        "card_usage_risk_metrics": marts.card_usage_risk_metrics(cards, txns),
        "merchant_geography_metrics": marts.merchant_geography_metrics(txns),
    }
    for name, table in expected.items():
        curated = spark.read.parquet(f"{out}/curated/{name}")
        assert curated.dtypes == table.dtypes
        assert sorted(map(str, curated.collect())) == sorted(map(str, table.collect()))
    monkeypatch.setattr(derived, "read_loads", lambda *_: 1 / 0)
    monkeypatch.setattr(runs, "read_processed", lambda *_: 1 / 0)
    runs.refresh_curated(spark, out, users, cards)
