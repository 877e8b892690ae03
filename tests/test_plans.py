"""Physical plans: no Python in the hot path, no cartesian products, pruned scans, one dedup shuffle."""

from __future__ import annotations

import pytest

from cardlake.operators import cleaning, marts
from cardlake.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["customer_financial_metrics_compat", "card_usage_risk_metrics_compat", "city_transaction_metrics",
     "card_type_spend_metrics", "card_running_spend", "customer_rfm_segments", "stratified_state_sample",
     "data_quality_report", "error_type_breakdown"],
)
def test_no_python_and_no_cartesian(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for banned in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_customer_metrics_has_no_expand(spark, sf001):
    assert "Expand" not in plan(jobs.customer_financial_metrics_compat(spark, sf001))


def test_reports_on_processed_layer_read_only_needed_columns(spark, sf001, tmp_path):
    # Deduplication compares whole rows, so raw scans read every column; reports
    # that run on the written processed layer read only what they use.
    from cardlake.operators import reports

    path = str(tmp_path / "processed")
    jobs.Inputs(spark, sf001).transactions().write.parquet(path)
    text = plan(reports.city_transaction_metrics(spark.read.parquet(path)))
    assert "ReadSchema: struct<amount:decimal(12,2),merchant_city:string>" in text


def test_filter_pushed_to_scan(spark, sf001):
    from cardlake.sources.tables import RawTables

    df = RawTables(spark, sf001).transactions.where("client_id = 1007").select("id")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(client_id), EqualTo(client_id,1007)]" in text
    assert "ReadSchema: struct<id:bigint,client_id:bigint>" in text


def test_dedup_uses_group_limit(spark, sf001):
    from cardlake.sources.tables import RawTables

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(cleaning.clean_transactions(RawTables(spark, sf001).transactions))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("WindowGroupLimit") >= 1
    assert text.count("Exchange hashpartitioning(transaction_id") == 1


def test_marts_join_aggregates_not_rows(spark, sf001):
    inp = jobs.Inputs(spark, sf001)
    text = plan(marts.customer_financial_metrics(inp.users(), inp.transactions(), inp.cards()))
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text
    assert "HashAggregate" in text


def test_sessions_shuffle_transactions_once_by_id_and_once_by_card_and_day(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.card_usage_sessions(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("FileScan") == 1
    assert "Join" not in text
    assert text.count("- Exchange hashpartitioning(") == 3  # the third has only sessions close to midnight
