"""Runnable jobs: each takes a session and where its tables are.

A job reads ``card_txns``, ``card_holders``, ``payment_cards`` and
``mcc_codes`` from ``<source_dir>/<table>.parquet`` with their declared
schemas, composes the operators and returns a DataFrame. Instead of a folder
name it takes a ``Source``, to read CSV files or a written processed layer, to
set the reference day, and to say where and how tables are published.
Reports on the processed layer scan just the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import cards as card_reports
from cardlake.operators import approx, behavior, cleaning, forecast, graph, history, marts, matching, merchants, quality, reports
from cardlake.operators import customers as customer_reports
from cardlake.session import scratch_dir
from cardlake.sources.sinks import write_parquet
from cardlake.sources.tables import RawTables, Source


class Inputs:
    """Processed inputs of one job: built lazily from raw tables, or read from a written processed layer."""

    def __init__(self, spark: SparkSession, source: Source | str, compat: bool = False):
        self.spark, self.source, self.compat = spark, Source.of(source), compat
        self.as_of = self.source.as_of

    @property
    def raw(self) -> RawTables:
        return raw_tables(self.spark, self.source)

    def _processed(self, name: str) -> DataFrame | None:
        if self.source.kind != "processed":
            return None
        return self.spark.read.parquet(f"{self.source.folder.rstrip('/')}/processed/{name}")

    def transactions(self, keep_raw: tuple[str, ...] = ()) -> DataFrame:
        written = self._processed("transactions")
        if written is None:
            return cleaning.clean_transactions(self.raw.transactions, self.compat, keep_raw)
        if keep_raw:
            raise ValueError(f"this job needs raw tables: the processed layer does not keep {', '.join(keep_raw)}")
        return written

    def users(self) -> DataFrame:
        written = self._processed("users")
        return cleaning.clean_users(self.raw.users, self.compat) if written is None else written

    def cards(self) -> DataFrame:
        written = self._processed("cards")
        return cleaning.clean_cards(self.raw.cards, self.compat, self.as_of) if written is None else written

    def customers(self) -> DataFrame:
        return marts.customer_financial_metrics(self.users(), self.transactions(), self.cards(), self.compat)


def raw_tables(spark: SparkSession, source: Source | str) -> RawTables:
    source = Source.of(source)
    if source.kind not in ("raw", "csv"):
        raise ValueError(f"this job needs raw tables, not {source.kind} ones")
    return RawTables(spark, source.folder, "csv" if source.kind == "csv" else "parquet")


def _publish(spark: SparkSession, df: DataFrame, name: str, source: Source | str) -> DataFrame:
    source = Source.of(source)
    target = f"{source.out_dir.rstrip('/')}/{name}" if source.out_dir else scratch_dir(spark, name)
    write_parquet(df, target, source.mode)
    return spark.read.parquet(target)


# --------------------------------------------------------------------------- processed layer


def clean_transactions(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Processed transactions, written as Parquet and read back."""
    return _publish(spark, Inputs(spark, source_dir).transactions(), "processed-transactions", source_dir)


def clean_transactions_compat(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Processed transactions with the legacy arithmetic, written as Parquet."""
    return _publish(spark, Inputs(spark, source_dir, compat=True).transactions(), "processed-transactions-compat", source_dir)


def clean_users(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Processed users, written as Parquet and read back."""
    return _publish(spark, Inputs(spark, source_dir).users(), "processed-users", source_dir)


def clean_users_compat(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Processed users with unsigned money, in the legacy arithmetic."""
    return Inputs(spark, source_dir, compat=True).users()


def clean_cards(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Processed cards (no card numbers or security codes), written as Parquet and read back."""
    return _publish(spark, Inputs(spark, source_dir).cards(), "processed-cards", source_dir)


def clean_cards_compat(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Processed cards with unsigned credit limits, in the legacy arithmetic."""
    return Inputs(spark, source_dir, compat=True).cards()


# --------------------------------------------------------------------------- curated layer


def customer_financial_metrics(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Curated customer table, written as Parquet and read back."""
    return _publish(spark, Inputs(spark, source_dir).customers(), "curated-customer-financial-metrics", source_dir)


def customer_financial_metrics_compat(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Customer table with the legacy join inflation."""
    return Inputs(spark, source_dir, compat=True).customers()


def card_usage_risk_metrics(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Curated card table, written as Parquet and read back."""
    inp = Inputs(spark, source_dir)
    return _publish(
        spark, marts.card_usage_risk_metrics(inp.cards(), inp.transactions()), "curated-card-usage-risk-metrics", source_dir
    )


def card_usage_risk_metrics_compat(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Card table over compat inputs (chip count counts swipe and online payments)."""
    inp = Inputs(spark, source_dir, compat=True)
    return marts.card_usage_risk_metrics(inp.cards(), inp.transactions())


def merchant_geography_metrics(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Curated merchant geography table, written as Parquet and read back."""
    inp = Inputs(spark, source_dir)
    return _publish(spark, marts.merchant_geography_metrics(inp.transactions()), "curated-merchant-geography-metrics", source_dir)


def merchant_geography_metrics_compat(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Merchant geography over compat transactions (refunds count as spend)."""
    return marts.merchant_geography_metrics(Inputs(spark, source_dir, compat=True).transactions())


# --------------------------------------------------------------------------- reports


def city_transaction_metrics(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return reports.city_transaction_metrics(Inputs(spark, source_dir).transactions())


def city_transaction_metrics_compat(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return reports.city_transaction_metrics(Inputs(spark, source_dir, compat=True).transactions())


def top_cities_by_volume(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return reports.top_cities_by_volume(Inputs(spark, source_dir).transactions())


def city_error_ranking(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return reports.city_error_ranking(Inputs(spark, source_dir).transactions())


def state_spend_summary(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return reports.state_spend_summary(Inputs(spark, source_dir).transactions())


def merchant_category_spend(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return reports.merchant_category_spend(inp.transactions(), inp.raw.mcc_codes)


def spend_rollup_state_city(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return reports.spend_rollup_state_city(Inputs(spark, source_dir).transactions())


def mcc_chip_pivot(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return reports.mcc_chip_pivot(Inputs(spark, source_dir).transactions())


def monthly_transaction_volume(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return reports.monthly_transaction_volume(Inputs(spark, source_dir).transactions())


def online_share_by_month(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return reports.online_share_by_month(Inputs(spark, source_dir).transactions())


def error_type_breakdown(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return reports.error_type_breakdown(Inputs(spark, source_dir).transactions(keep_raw=("errors",)))


def merchant_repeat_customers(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return reports.merchant_repeat_customers(Inputs(spark, source_dir).transactions())


def card_type_error_rates(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return card_reports.card_type_error_rates(inp.cards(), inp.transactions(keep_raw=("errors",)))


def card_type_credit_metrics(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return card_reports.card_type_credit_metrics(Inputs(spark, source_dir).cards())


def card_type_spend_metrics(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return card_reports.card_type_spend_metrics(inp.cards(), inp.transactions())


def card_type_spend_metrics_compat(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir, compat=True)
    return card_reports.card_type_spend_metrics(inp.cards(), inp.transactions(), compat=True)


def most_used_card_type(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return card_reports.most_used_card_type(inp.cards(), inp.transactions())


def chip_vs_non_chip(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return card_reports.chip_vs_non_chip(inp.cards(), inp.transactions())


def expired_card_usage(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return card_reports.expired_card_usage(inp.cards(), inp.transactions())


def card_brand_metrics(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return card_reports.card_brand_metrics(inp.cards(), inp.transactions())


def dark_web_card_exposure(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return card_reports.dark_web_card_exposure(inp.cards(), inp.transactions())


def card_expiry_calendar(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return card_reports.card_expiry_calendar(inp.cards(), inp.transactions())


def card_activation_lag(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return card_reports.card_activation_lag(inp.cards(), inp.transactions())


def stale_pin_cards(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return card_reports.stale_pin_cards(inp.cards(), inp.transactions(), inp.as_of)


def shared_card_ids(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return card_reports.shared_card_ids(Inputs(spark, source_dir).cards())


def brand_type_cube(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return card_reports.brand_type_cube(Inputs(spark, source_dir).cards())


def credit_score_by_age(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return customer_reports.credit_score_by_age(Inputs(spark, source_dir).users())


def income_band_credit_scores(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return customer_reports.income_band_credit_scores(Inputs(spark, source_dir).users())


def spending_by_age(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return customer_reports.spending_by_age(Inputs(spark, source_dir).customers())


def age_band_spending(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return customer_reports.age_band_spending(Inputs(spark, source_dir).customers())


def gender_spend_summary(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return customer_reports.gender_spend_summary(Inputs(spark, source_dir).customers())


def credit_income_ratios(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return customer_reports.credit_income_ratios(Inputs(spark, source_dir).customers())


def debt_to_income_bands(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return customer_reports.debt_to_income_bands(Inputs(spark, source_dir).customers())


def customer_lifetime_value(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return customer_reports.customer_lifetime_value(Inputs(spark, source_dir).customers())


def customer_monthly_spend(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return customer_reports.customer_monthly_spend(Inputs(spark, source_dir).transactions())


def credit_utilization(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return customer_reports.credit_utilization(inp.users(), inp.cards(), inp.transactions())


def customers_without_activity(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return customer_reports.customers_without_activity(inp.users(), inp.cards(), inp.transactions())


# --------------------------------------------------------------------------- quality


def write_processed(spark: SparkSession, source: Source | str, root: str, mode: str = "error", compat: bool = False) -> Inputs:
    """Write the processed layer under ``<root>/processed`` and return it as inputs."""
    inp = Inputs(spark, source, compat)
    for name, df in (("transactions", inp.transactions()), ("users", inp.users()), ("cards", inp.cards())):
        write_parquet(df, f"{root}/processed/{name}", mode)
    return Inputs(spark, Source(root, "processed", as_of=inp.as_of), compat)


def data_quality_report(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Rule counts per raw table, written next to the processed layer that they describe, and read back."""
    source, raw = Source.of(source_dir), raw_tables(spark, source_dir)
    root = (source.out_dir or scratch_dir(spark, "layers")).rstrip("/")
    done = write_processed(spark, source, root, source.mode)
    report = quality.data_quality_report(raw.transactions, raw.users, raw.cards, done.transactions(), done.users(), done.cards())
    write_parquet(report, f"{root}/quality/data_quality_report", source.mode)
    return spark.read.parquet(f"{root}/quality/data_quality_report")


def rejected_rows(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Quarantined raw records, written as Parquet and read back."""
    raw = raw_tables(spark, source_dir)
    return _publish(spark, quality.rejected_rows(raw.transactions, raw.users, raw.cards), "quality-rejected-rows", source_dir)


def profile_raw_tables(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    raw = raw_tables(spark, source_dir)
    return quality.profile_raw_tables(raw.transactions, raw.users, raw.cards)


def row_count_reconciliation(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    raw = raw_tables(spark, source_dir)
    return quality.row_count_reconciliation(raw.transactions, raw.users, raw.cards)


def curated_spend_reconciliation(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    txns, users, cards = inp.transactions(), inp.users(), inp.cards()
    return quality.curated_spend_reconciliation(
        txns,
        marts.merchant_geography_metrics(txns),
        marts.customer_financial_metrics(users, txns, cards),
        users,
        cards,
    )


def orphan_transactions(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return quality.orphan_transactions(inp.transactions(), inp.users(), inp.cards())


def conflicting_duplicates(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return quality.conflicting_duplicates(raw_tables(spark, source_dir).transactions)


def late_arrivals(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return quality.late_arrivals(raw_tables(spark, source_dir).transactions)


def enforce_raw_schema(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Raw transactions bound to their declared schema by name; bad values become NULL."""
    return raw_tables(spark, source_dir).transactions


# --------------------------------------------------------------------------- history, matches and merchants


def _once(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to scratch storage and read back, for inputs that a job reads more than once."""
    path = scratch_dir(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)


def transaction_versions(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Every state that each transaction was in, written as Parquet and read back."""
    return _publish(spark, history.transaction_versions(raw_tables(spark, source_dir).transactions), "transaction-versions", source_dir)


def month_close_restatement(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """How far each month moved after its books closed."""
    return history.month_close_restatement(history.transaction_versions(raw_tables(spark, source_dir).transactions))


def refund_matching(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Refunds with the purchases that they reverse."""
    raw = raw_tables(spark, source_dir).transactions
    purchases = _once(spark, cleaning.clean_transactions(raw), "purchases")
    return matching.refund_matching(_once(spark, matching.clean_refunds(raw, purchases), "refunds"), purchases)


def enriched_transactions(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """One wide transaction table for analysis tools, written as Parquet and read back."""
    inp = Inputs(spark, source_dir)
    transactions, codes = _once(spark, inp.transactions(), "transactions"), inp.raw.mcc_codes
    return _publish(spark, matching.enriched_transactions(transactions, inp.users(), inp.cards(), codes), "enriched-transactions", source_dir)


def merchant_directory(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Curated merchant table, written as Parquet and read back."""
    inp = Inputs(spark, source_dir)
    return _publish(spark, merchants.merchant_directory(inp.transactions(), inp.raw.mcc_codes), "curated-merchant-directory", source_dir)


def merchant_monthly_performance(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Each merchant's months against the month before and against its category."""
    columns = ("merchant_id", "client_id", "transaction_date", "amount", "mcc", "has_error")
    return merchants.merchant_monthly_performance(_once(spark, Inputs(spark, source_dir).transactions().select(*columns), "merchant-transactions"))


def customer_activity_forecast(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """How likely each customer is to use a card again within 90 days."""
    return forecast.customer_activity_forecast(_once(spark, forecast.daily_activity(Inputs(spark, source_dir).transactions()), "daily-activity"))


def common_purchase_points(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    """Merchants where cards that are now exposed were used unusually often."""
    inp = Inputs(spark, source_dir)
    used = _once(spark, inp.transactions().select("merchant_id", "card_id").distinct(), "cards-used")
    return merchants.common_purchase_points(used, inp.cards())


# --------------------------------------------------------------------------- behaviour


def card_running_spend(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return behavior.card_running_spend(Inputs(spark, source_dir).transactions())


def transaction_gaps(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return behavior.transaction_gaps(Inputs(spark, source_dir).transactions())


def rolling_30day_client_spend(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return behavior.rolling_30day_client_spend(Inputs(spark, source_dir).transactions())


def card_velocity_alerts(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return behavior.card_velocity_alerts(Inputs(spark, source_dir).transactions(keep_raw=("date",)))


def card_usage_sessions(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return behavior.card_usage_sessions(Inputs(spark, source_dir).transactions(keep_raw=("date",)))


def impossible_travel_alerts(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return behavior.impossible_travel_alerts(Inputs(spark, source_dir).transactions(keep_raw=("date",)))


def client_amount_outliers(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return behavior.client_amount_outliers(Inputs(spark, source_dir).transactions())


def first_month_cohorts(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return behavior.first_month_cohorts(Inputs(spark, source_dir).transactions())


def customer_rfm_segments(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return behavior.customer_rfm_segments(Inputs(spark, source_dir).transactions(), Source.of(source_dir).as_of)


def card_spend_rank_within_client(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return behavior.card_spend_rank_within_client(Inputs(spark, source_dir).transactions())


# --------------------------------------------------------------------------- sketches, samples, graph


def approx_distinct_clients_per_merchant(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return approx.approx_distinct_clients_per_merchant(Inputs(spark, source_dir).transactions())


def approx_amount_quantiles_by_mcc(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return approx.approx_amount_quantiles_by_mcc(Inputs(spark, source_dir).transactions())


def approx_top_merchants(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return approx.approx_top_merchants(Inputs(spark, source_dir).transactions())


def stratified_state_sample(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    return approx.stratified_state_sample(Inputs(spark, source_dir).transactions())


def linked_client_groups(spark: SparkSession, source_dir: Source | str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return graph.linked_client_groups(inp.cards(), inp.transactions())
