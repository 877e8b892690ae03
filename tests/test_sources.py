"""Schema binding, CSV parsing, save modes and partitioned writes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardlake.plans import layered
from cardlake.schemas import RAW_TRANSACTIONS
from cardlake.sources.csv import read_csv_raw, write_csv
from cardlake.sources.sinks import write_partitioned
from cardlake.sources.tables import MissingColumnError, Source, enforce_schema


def test_enforce_schema_binds_by_name(spark):
    # made-up record: columns reordered, an id that is text, an extra column
    row = [("x", "n/a", "2020-01-01 00:00:00", "$1.00", "Swipe Transaction", "3", "Boston", "MA", "2134.0", "5411",
            None, "2020-01-01 00:00:00", "12", "7")]
    cols = ["extra", "id", "date", "amount", "use_chip", "merchant_id", "merchant_city", "merchant_state", "zip",
            "mcc", "errors", "received_at", "client_id", "card_id"]
    df = spark.createDataFrame(row, ", ".join(f"{c} string" for c in cols))
    out = enforce_schema(df, RAW_TRANSACTIONS)
    assert out.columns == [f.name for f in RAW_TRANSACTIONS.fields] + ["extra"]
    r = out.collect()[0]
    assert r.id is None and r.client_id == 12 and r.card_id == 7 and r.mcc == 5411 and r.extra == "x"
    assert r.received_at == dt.datetime(2020, 1, 1)
    with pytest.raises(MissingColumnError):
        enforce_schema(df.drop("amount"), RAW_TRANSACTIONS)


def test_csv_quotes_and_newlines(spark, tmp_path):
    # made-up delivery: a quoted comma, a doubled quote, a line break inside a field, a malformed line
    text = (
        'id,date,client_id,card_id,amount,use_chip,merchant_id,merchant_city,merchant_state,zip,mcc,errors,received_at\n'
        '1,2020-01-01 10:00:00,5,6,"$1,000.00",Chip Transaction,7,"Boston, MA","MA",2134.0,5411,"Bad PIN,Bad CVV",2020-01-01T10:05:00Z\n'
        '2,2020-01-01 10:00:00,5,6,$3.00,"say ""hi""",7,"New\nTown",MA,,5411,,2020-01-01T10:05:00Z\n'
        'oops,not,enough\n'
    )
    path = tmp_path / "t.csv"
    path.write_text(text)
    out = read_csv_raw(spark, str(path), RAW_TRANSACTIONS).orderBy("id").collect()
    assert len(out) == 3
    first, second = [r for r in out if r.id == 1][0], [r for r in out if r.id == 2][0]
    assert first.amount == "$1,000.00" and first.merchant_city == "Boston, MA" and first.errors == "Bad PIN,Bad CVV"
    assert second.use_chip == 'say "hi"' and second.merchant_city == "New\nTown"
    assert [r for r in out if r.id is None][0].client_id is None


def test_layered_run_modes(spark, sf0001, tmp_path):
    out = str(tmp_path / "lake")
    first = {(r.layer, r.table_name): r.row_count for r in layered.run_layers(spark, sf0001, out).collect()}
    assert len(first) == 6 and all(v > 0 for v in first.values())
    with pytest.raises(Exception):
        layered.run_layers(spark, sf0001, out)
    again = {(r.layer, r.table_name): r.row_count for r in layered.run_layers(spark, sf0001, out, mode="overwrite").collect()}
    assert again == first
    for name in ("cards",):
        cols = spark.read.parquet(f"{out}/processed/{name}").columns
        assert "card_number" not in cols and "cvv" not in cols


def test_partitioned_write_replaces_only_present_months(spark, sf0001, tmp_path):
    from cardlake.plans.jobs import Inputs

    path = str(tmp_path / "by_month")
    txns = Inputs(spark, sf0001).transactions()
    layered.write_transactions_by_month(txns, path)
    back = layered.read_transactions_by_month(spark, path)
    assert back.count() == txns.count()
    month = dt.date(2020, 1, 1)
    one = back.where(F.col("txn_month") == F.lit(month))
    assert "PartitionFilters" in one._jdf.queryExecution().executedPlan().toString()
    expected = txns.where(F.trunc("transaction_date", "month") == F.lit(month)).count()
    assert one.count() == expected
    layered.write_transactions_by_month(txns.where(F.trunc("transaction_date", "month") == F.lit(month)).limit(1), path)
    after = layered.read_transactions_by_month(spark, path)
    assert after.where(F.col("txn_month") == F.lit(month)).count() == 1
    assert after.count() == txns.count() - expected + 1
    assert any(d.startswith("txn_month=") for d in os.listdir(path))


def test_csv_files_with_their_own_column_orders(spark, tmp_path):
    # made-up deliveries: the second file has another order and a column of its own
    names = [f.name for f in RAW_TRANSACTIONS.fields]
    row = {**dict.fromkeys(names, ""), "id": "1", "client_id": "5", "amount": "$1.00", "merchant_city": "Boston"}
    (tmp_path / "a b.csv").write_text(",".join(names) + "\n" + ",".join(row[n] for n in names) + "\n")
    other = {**row, "id": "2", "merchant_city": "Austin", "note": "new"}
    (tmp_path / "c.csv").write_text(",".join(reversed(other)) + "\n" + ",".join(reversed(other.values())) + "\n")
    out = {r.id: r for r in read_csv_raw(spark, str(tmp_path), RAW_TRANSACTIONS).collect()}
    assert {i: (r.client_id, r.amount, r.merchant_city, r.note) for i, r in out.items()} == {
        1: (5, "$1.00", "Boston", None), 2: (5, "$1.00", "Austin", "new")
    }


def test_written_csv_files_stay_small(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "concat('line one\n', id) AS text")
    write_csv(rows, str(tmp_path / "t"), rows_per_file=300)
    parts = [spark.read.csv(str(file), header=True, multiLine=True).count() for file in (tmp_path / "t").glob("*.csv")]
    assert sorted(parts) == [100, 300, 300, 300]
    back = read_csv_raw(spark, str(tmp_path / "t"), rows.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_layers_from_csv_equal_layers_from_parquet(spark, sf0001, tmp_path):
    for name in ("card_txns", "card_holders", "payment_cards"):
        write_csv(spark.read.parquet(f"{sf0001}/{name}.parquet"), f"{tmp_path}/raw/{name}.csv")
    rows = lambda df: sorted(map(tuple, df.collect()))
    from_csv = layered.run_layers(spark, Source(f"{tmp_path}/raw", "csv"), f"{tmp_path}/csv", as_of="2024-01-01")
    assert rows(from_csv) == rows(layered.run_layers(spark, sf0001, f"{tmp_path}/parquet", as_of="2024-01-01"))


def test_a_month_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(400_000).selectExpr("id", "date'2020-01-01' AS month", "uuid() AS text")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_partitioned(rows, str(tmp_path / "t"), "month")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(os.listdir(tmp_path / "t" / "month=2020-01-01")) > 4  # data files and their checksums
