"""Reports over processed transactions: cities, states, months, categories, errors.

Every report is one or two aggregations with partial (map-side) combining,
so the shuffle carries one row per group and task, never raw rows. Ranked
reports return every group, sorted; ``top_k`` cuts a ranked report for
display (planned as a single take-ordered step, not a full sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.money import MONEY_SUM
from cardlake.functions.ratios import mean_of, safe_ratio
from cardlake.operators.cleaning import CLEAN_COMPAT_CTES_SQL, CLEAN_CTES_SQL

ONLINE = "ONLINE"


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``."""
    return df.orderBy(*order).limit(k)


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


# --------------------------------------------------------------------------- cities


def city_transaction_metrics(transactions: DataFrame) -> DataFrame:
    """Cities by transaction count: count, spend and mean per non-NULL city.

    Cities are already trimmed and upper-cased, so the same name in two
    states is one city and ``ONLINE`` is a city. Sorted by count descending,
    ties by city.
    """
    return (
        transactions.where(F.col("merchant_city").isNotNull())
        .groupBy("merchant_city")
        .agg(F.count("*").alias("total_transactions"), F.sum("amount").alias("total_spent"))
        .select(
            "merchant_city",
            "total_transactions",
            F.col("total_spent").cast(MONEY_SUM).alias("total_spent"),
            mean_of("total_spent", "total_transactions").alias("avg_transaction_value"),
        )
        .orderBy(F.col("total_transactions").desc(), F.col("merchant_city").asc())
    )


def top_cities_by_volume(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most transactions, as the city report ranks them."""
    return top_k(
        city_transaction_metrics(transactions),
        [F.col("total_transactions").desc(), F.col("merchant_city").asc()],
        k,
    )


def city_error_ranking(transactions: DataFrame) -> DataFrame:
    """Cities by error count descending (ties by city), with volume and error rate."""
    return (
        transactions.where(F.col("merchant_city").isNotNull())
        .groupBy("merchant_city")
        .agg(F.count_if(F.col("has_error")).alias("error_transactions"), F.count("*").alias("total_transactions"))
        .withColumn("error_rate", safe_ratio("error_transactions", "total_transactions"))
        .orderBy(F.col("error_transactions").desc(), F.col("merchant_city").asc())
    )


# --------------------------------------------------------------------------- places and categories


def state_spend_summary(transactions: DataFrame) -> DataFrame:
    """Per merchant state (``ONLINE`` when none): volume, spend, distinct cities and clients, spend share."""
    per_state = transactions.groupBy("merchant_state").agg(
        F.count("*").alias("transactions"),
        F.sum("amount").cast(MONEY_SUM).alias("total_spend"),
        F.count_distinct("merchant_city").alias("cities"),
        F.count_distinct("client_id").alias("clients"),
    )
    overall = per_state.select(F.sum("total_spend")).scalar()
    return per_state.withColumn("spend_share", safe_ratio("total_spend", overall))


def merchant_category_spend(transactions: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """Per category code: volume, spend, distinct merchants and error rate, labelled from the lookup.

    The lookup is joined after aggregating, so the join sees one row per
    code; codes missing from the lookup keep NULL labels.
    """
    per_code = transactions.groupBy("mcc").agg(
        F.count("*").alias("transactions"),
        F.sum("amount").cast(MONEY_SUM).alias("total_spend"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.count_if(F.col("has_error")).alias("errors"),
    )
    labels = mcc_codes.select("mcc", "description", "category_group")
    return per_code.join(labels, "mcc", "left").select(
        "mcc",
        "description",
        "category_group",
        "transactions",
        "total_spend",
        "merchants",
        safe_ratio("errors", "transactions").alias("error_rate"),
    )


def spend_rollup_state_city(transactions: DataFrame) -> DataFrame:
    """Spend with subtotals: level 0 per (state, city), 1 per state, 2 overall.

    A real NULL city is its own level-0 group; rolled-up columns are NULL.
    """
    gid = F.grouping_id("merchant_state", "merchant_city")
    return (
        transactions.rollup("merchant_state", "merchant_city")
        .agg(gid.alias("gid"), F.count("*").alias("transactions"), F.sum("amount").cast(MONEY_SUM).alias("spend"))
        .select(
            F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int").alias("level"),
            "merchant_state",
            "merchant_city",
            "transactions",
            "spend",
        )
    )


def entry_method_split(prefixes: dict[str, Column]) -> list[Column]:
    """Count and spend aggregates for each named predicate (``<name>_count``, ``<name>_spend``)."""
    out = []
    for prefix, predicate in prefixes.items():
        out.append(F.count_if(predicate).alias(f"{prefix}_count"))
        out.append(F.sum(F.when(predicate, F.col("amount"))).cast(MONEY_SUM).alias(f"{prefix}_spend"))
    return out


def mcc_chip_pivot(transactions: DataFrame) -> DataFrame:
    """Per category code, count and spend pivoted by entry method: chip, other, unknown."""
    chip = F.col("use_chip")
    methods = {"chip": chip == "Yes", "other": chip == "No", "unknown": chip.isNull()}
    return transactions.groupBy("mcc").agg(*entry_method_split(methods))


# --------------------------------------------------------------------------- months


def monthly_transaction_volume(transactions: DataFrame) -> DataFrame:
    """Per calendar month: volume, spend, mean, errors and distinct active clients."""
    return (
        transactions.where(F.col("transaction_date").isNotNull())
        .groupBy(_month("transaction_date").alias("txn_month"))
        .agg(
            F.count("*").alias("transactions"),
            F.sum("amount").cast(MONEY_SUM).alias("total_spend"),
            F.count_if(F.col("has_error")).alias("error_transactions"),
            F.count_distinct("client_id").alias("active_clients"),
        )
        .select(
            "txn_month",
            "transactions",
            "total_spend",
            mean_of("total_spend", "transactions").alias("avg_amount"),
            "error_transactions",
            "active_clients",
        )
    )


def online_share_by_month(transactions: DataFrame) -> DataFrame:
    """Per month: share of transactions and spend made online (city ``ONLINE``)."""
    online = F.col("merchant_city") == ONLINE
    return (
        transactions.where(F.col("transaction_date").isNotNull())
        .groupBy(_month("transaction_date").alias("txn_month"))
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(online).alias("online_transactions"),
            F.sum("amount").cast(MONEY_SUM).alias("spend"),
            F.coalesce(F.sum(F.when(online, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("online_spend"),
        )
        .withColumn("online_share", safe_ratio("online_transactions", "transactions"))
    )


# --------------------------------------------------------------------------- errors


def error_types(errors: str) -> Column:
    """The distinct problems that a comma-separated error text lists."""
    return F.array_distinct(F.filter(F.transform(F.split(F.col(errors), ","), lambda s: F.trim(s)), lambda s: s != ""))


def error_type_breakdown(transactions_with_errors: DataFrame) -> DataFrame:
    """Authorization problems: transactions and spend per error type.

    Input carries the surviving record's error text as ``raw_errors``. The
    text is split at commas, pieces trimmed, empty pieces dropped and a type
    listed twice in one text counted once. ``share`` is over all processed
    transactions, errors or not.
    """
    per_type = (
        transactions_with_errors.where(F.col("raw_errors").isNotNull())
        .select(F.explode(error_types("raw_errors")).alias("error_type"), "amount")
        .groupBy("error_type")
        .agg(F.count("*").alias("transactions"), F.sum("amount").cast(MONEY_SUM).alias("spend"))
    )
    total = transactions_with_errors.select(F.count("*")).scalar()
    return per_type.withColumn("share", safe_ratio("transactions", total))


def merchant_repeat_customers(transactions: DataFrame) -> DataFrame:
    """Per merchant: its customers, and those who bought there in two or more calendar months.

    Transactions collapse to one row per merchant and customer before merchants
    are summed up, so a merchant with a tenth of all sales is spread over many
    tasks.
    """
    month = F.trunc("transaction_date", "month")
    visits = (
        transactions.where("merchant_id IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy("merchant_id", "client_id")
        .agg((F.min(month) < F.max(month)).alias("returned"))
    )
    per_merchant = visits.groupBy("merchant_id").agg(F.count("*").alias("customers"), F.count_if("returned").alias("repeat_customers"))
    return per_merchant.withColumn("repeat_share", safe_ratio("repeat_customers", "customers"))


# --------------------------------------------------------------------------- DuckDB statements used as test oracles

_CITY_SELECT = """
SELECT merchant_city, count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spent,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction_value
FROM clean_transactions WHERE merchant_city IS NOT NULL GROUP BY merchant_city
"""
CITY_TRANSACTION_METRICS_SQL = f"WITH {CLEAN_CTES_SQL} {_CITY_SELECT} ORDER BY total_transactions DESC, merchant_city"
CITY_TRANSACTION_METRICS_COMPAT_SQL = (
    f"WITH {CLEAN_COMPAT_CTES_SQL} {_CITY_SELECT} ORDER BY total_transactions DESC, merchant_city"
)
TOP_CITIES_BY_VOLUME_SQL = f"{CITY_TRANSACTION_METRICS_SQL} LIMIT 10"

CITY_ERROR_RANKING_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT merchant_city, count(*) FILTER (WHERE has_error) AS error_transactions, count(*) AS total_transactions,
       CAST(count(*) FILTER (WHERE has_error) AS DOUBLE) / count(*) AS error_rate
FROM clean_transactions WHERE merchant_city IS NOT NULL GROUP BY merchant_city
ORDER BY error_transactions DESC, merchant_city"""

STATE_SPEND_SUMMARY_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT merchant_state, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spend,
       count(DISTINCT merchant_city) AS cities, count(DISTINCT client_id) AS clients,
       CAST(sum(amount) AS DOUBLE) / (SELECT CAST(sum(amount) AS DOUBLE) FROM clean_transactions) AS spend_share
FROM clean_transactions GROUP BY merchant_state"""

MERCHANT_CATEGORY_SPEND_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT t.mcc, m.description, m.category_group, count(*) AS transactions,
       CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_spend, count(DISTINCT t.merchant_id) AS merchants,
       CAST(count(*) FILTER (WHERE t.has_error) AS DOUBLE) / count(*) AS error_rate
FROM clean_transactions t LEFT JOIN mcc_codes m ON t.mcc = m.mcc
GROUP BY t.mcc, m.description, m.category_group"""

SPEND_ROLLUP_STATE_CITY_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT 0 AS level, merchant_state, merchant_city, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS spend
FROM clean_transactions GROUP BY merchant_state, merchant_city
UNION ALL
SELECT 1, merchant_state, NULL, count(*), CAST(sum(amount) AS DECIMAL(22,2))
FROM clean_transactions GROUP BY merchant_state
UNION ALL
SELECT 2, NULL, NULL, count(*), CAST(sum(amount) AS DECIMAL(22,2)) FROM clean_transactions"""

MCC_CHIP_PIVOT_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT mcc,
       count(*) FILTER (WHERE use_chip = 'Yes') AS chip_count,
       CAST(sum(amount) FILTER (WHERE use_chip = 'Yes') AS DECIMAL(22,2)) AS chip_spend,
       count(*) FILTER (WHERE use_chip = 'No') AS other_count,
       CAST(sum(amount) FILTER (WHERE use_chip = 'No') AS DECIMAL(22,2)) AS other_spend,
       count(*) FILTER (WHERE use_chip IS NULL) AS unknown_count,
       CAST(sum(amount) FILTER (WHERE use_chip IS NULL) AS DECIMAL(22,2)) AS unknown_spend
FROM clean_transactions GROUP BY mcc"""

MONTHLY_TRANSACTION_VOLUME_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS txn_month, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_spend, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
       count(*) FILTER (WHERE has_error) AS error_transactions, count(DISTINCT client_id) AS active_clients
FROM clean_transactions WHERE transaction_date IS NOT NULL GROUP BY 1"""

ONLINE_SHARE_BY_MONTH_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS txn_month, count(*) AS transactions,
       count(*) FILTER (WHERE merchant_city = 'ONLINE') AS online_transactions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS spend,
       CAST(coalesce(sum(amount) FILTER (WHERE merchant_city = 'ONLINE'), 0) AS DECIMAL(22,2)) AS online_spend,
       CAST(count(*) FILTER (WHERE merchant_city = 'ONLINE') AS DOUBLE) / count(*) AS online_share
FROM clean_transactions WHERE transaction_date IS NOT NULL GROUP BY 1"""

ERROR_TYPE_BREAKDOWN_SQL = f"""WITH {CLEAN_CTES_SQL},
pieces AS (
    SELECT DISTINCT transaction_id, amount, trim(piece) AS error_type
    FROM clean_transactions, unnest(string_split(raw_errors, ',')) AS u(piece)
    WHERE raw_errors IS NOT NULL AND trim(piece) <> ''
)
SELECT error_type, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(22,2)) AS spend,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM clean_transactions) AS share
FROM pieces GROUP BY error_type"""

MERCHANT_REPEAT_CUSTOMERS_SQL = f"""WITH {CLEAN_CTES_SQL},
visits AS (
    SELECT merchant_id, client_id, count(DISTINCT date_trunc('month', transaction_date)) AS months
    FROM clean_transactions WHERE merchant_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
)
SELECT merchant_id, count(*) AS customers, count(*) FILTER (months > 1) AS repeat_customers,
       CAST(count(*) FILTER (months > 1) AS DOUBLE) / count(*) AS repeat_share
FROM visits GROUP BY merchant_id"""
