"""Each query against an independent DuckDB statement of it, at sf0.01."""

from __future__ import annotations

import os

import pytest

from cardlake.operators import behavior, cards, cleaning, customers, history, marts, matching, merchants, quality, reports
from cardlake.plans import jobs
from tests.compare import assert_same_rows

CASES = {
    "clean_transactions": cleaning.CLEAN_TRANSACTIONS_SQL,
    "clean_transactions_compat": cleaning.CLEAN_TRANSACTIONS_COMPAT_SQL,
    "clean_users": cleaning.CLEAN_USERS_SQL,
    "clean_users_compat": cleaning.CLEAN_USERS_COMPAT_SQL,
    "clean_cards": cleaning.CLEAN_CARDS_SQL,
    "clean_cards_compat": cleaning.CLEAN_CARDS_COMPAT_SQL,
    "customer_financial_metrics": marts.CUSTOMER_FINANCIAL_METRICS_SQL,
    "customer_financial_metrics_compat": marts.CUSTOMER_FINANCIAL_METRICS_COMPAT_SQL,
    "card_usage_risk_metrics": marts.CARD_USAGE_RISK_METRICS_SQL,
    "card_usage_risk_metrics_compat": marts.CARD_USAGE_RISK_METRICS_COMPAT_SQL,
    "merchant_geography_metrics": marts.MERCHANT_GEOGRAPHY_METRICS_SQL,
    "merchant_geography_metrics_compat": marts.MERCHANT_GEOGRAPHY_METRICS_COMPAT_SQL,
    "city_transaction_metrics": reports.CITY_TRANSACTION_METRICS_SQL,
    "city_transaction_metrics_compat": reports.CITY_TRANSACTION_METRICS_COMPAT_SQL,
    "top_cities_by_volume": reports.TOP_CITIES_BY_VOLUME_SQL,
    "city_error_ranking": reports.CITY_ERROR_RANKING_SQL,
    "state_spend_summary": reports.STATE_SPEND_SUMMARY_SQL,
    "merchant_category_spend": reports.MERCHANT_CATEGORY_SPEND_SQL,
    "spend_rollup_state_city": reports.SPEND_ROLLUP_STATE_CITY_SQL,
    "mcc_chip_pivot": reports.MCC_CHIP_PIVOT_SQL,
    "monthly_transaction_volume": reports.MONTHLY_TRANSACTION_VOLUME_SQL,
    "online_share_by_month": reports.ONLINE_SHARE_BY_MONTH_SQL,
    "error_type_breakdown": reports.ERROR_TYPE_BREAKDOWN_SQL,
    "merchant_repeat_customers": reports.MERCHANT_REPEAT_CUSTOMERS_SQL,
    "card_type_error_rates": cards.CARD_TYPE_ERROR_RATES_SQL,
    "card_type_credit_metrics": cards.CARD_TYPE_CREDIT_METRICS_SQL,
    "card_type_spend_metrics": cards.CARD_TYPE_SPEND_METRICS_SQL,
    "card_type_spend_metrics_compat": cards.CARD_TYPE_SPEND_METRICS_COMPAT_SQL,
    "most_used_card_type": cards.MOST_USED_CARD_TYPE_SQL,
    "chip_vs_non_chip": cards.CHIP_VS_NON_CHIP_SQL,
    "expired_card_usage": cards.EXPIRED_CARD_USAGE_SQL,
    "card_brand_metrics": cards.CARD_BRAND_METRICS_SQL,
    "dark_web_card_exposure": cards.DARK_WEB_CARD_EXPOSURE_SQL,
    "card_expiry_calendar": cards.CARD_EXPIRY_CALENDAR_SQL,
    "card_activation_lag": cards.CARD_ACTIVATION_LAG_SQL,
    "stale_pin_cards": cards.STALE_PIN_CARDS_SQL,
    "shared_card_ids": cards.SHARED_CARD_IDS_SQL,
    "brand_type_cube": cards.BRAND_TYPE_CUBE_SQL,
    "credit_score_by_age": customers.CREDIT_SCORE_BY_AGE_SQL,
    "income_band_credit_scores": customers.INCOME_BAND_CREDIT_SCORES_SQL,
    "spending_by_age": customers.SPENDING_BY_AGE_SQL,
    "age_band_spending": customers.AGE_BAND_SPENDING_SQL,
    "gender_spend_summary": customers.GENDER_SPEND_SUMMARY_SQL,
    "credit_income_ratios": customers.CREDIT_INCOME_RATIOS_SQL,
    "debt_to_income_bands": customers.DEBT_TO_INCOME_BANDS_SQL,
    "customer_monthly_spend": customers.CUSTOMER_MONTHLY_SPEND_SQL,
    "credit_utilization": customers.CREDIT_UTILIZATION_SQL,
    "customers_without_activity": customers.CUSTOMERS_WITHOUT_ACTIVITY_SQL,
    "orphan_transactions": quality.ORPHAN_TRANSACTIONS_SQL,
    "conflicting_duplicates": quality.CONFLICTING_DUPLICATES_SQL,
    "late_arrivals": quality.LATE_ARRIVALS_SQL,
    "curated_spend_reconciliation": quality.CURATED_SPEND_RECONCILIATION_SQL,
    "transaction_versions": history.TRANSACTION_VERSIONS_SQL,
    "month_close_restatement": history.MONTH_CLOSE_RESTATEMENT_SQL,
    "refund_matching": matching.REFUND_MATCHING_SQL,
    "enriched_transactions": matching.ENRICHED_TRANSACTIONS_SQL,
    "merchant_directory": merchants.MERCHANT_DIRECTORY_SQL,
    "merchant_monthly_performance": merchants.MERCHANT_MONTHLY_PERFORMANCE_SQL,
    "common_purchase_points": merchants.COMMON_PURCHASE_POINTS_SQL,
    "impossible_travel_alerts": behavior.IMPOSSIBLE_TRAVEL_ALERTS_SQL,
    "card_running_spend": behavior.CARD_RUNNING_SPEND_SQL,
    "transaction_gaps": behavior.TRANSACTION_GAPS_SQL,
    "rolling_30day_client_spend": behavior.ROLLING_30DAY_CLIENT_SPEND_SQL,
    "card_velocity_alerts": behavior.CARD_VELOCITY_ALERTS_SQL,
    "card_usage_sessions": behavior.CARD_USAGE_SESSIONS_SQL,
    "client_amount_outliers": behavior.CLIENT_AMOUNT_OUTLIERS_SQL,
    "first_month_cohorts": behavior.FIRST_MONTH_COHORTS_SQL,
    "card_spend_rank_within_client": behavior.CARD_SPEND_RANK_WITHIN_CLIENT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(df, path, CASES[name])
