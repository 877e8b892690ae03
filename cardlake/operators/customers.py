"""Customer reports built on the curated customer table and monthly spend.

Most take ``customer_financial_metrics`` as input (one row per customer),
so they aggregate a dimension-sized table, never the transaction fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.money import MONEY_SUM
from cardlake.functions.ratios import mean_of, safe_ratio
from cardlake.functions.text import normalize_text
from cardlake.operators.cleaning import CLEAN_CTES_SQL
from cardlake.operators.marts import CUSTOMER_METRICS_SELECT_SQL

# Debt-to-income bands: (label, lower bound inclusive); a ratio below the
# first bound, negative ones included, falls in the first band.
DEBT_TO_INCOME_BANDS = [("<0.5", None), ("0.5-1", 0.5), ("1-2", 1.0), (">=2", 2.0)]
INCOME_BAND_WIDTH = 25000
AGE_BAND_WIDTH = 10


def spending_by_age(customers: DataFrame) -> DataFrame:
    """Per age: customers, transactions, spend, spend per customer and per transaction."""
    return (
        customers.groupBy("current_age")
        .agg(
            F.count("*").alias("customers"),
            F.sum("total_transactions").cast("bigint").alias("transactions"),
            F.sum("total_spent").alias("total_spent"),
        )
        .withColumn("spend_per_customer", safe_ratio("total_spent", "customers"))
        .withColumn("spend_per_transaction", safe_ratio("total_spent", "transactions"))
    )


def age_band_spending(customers: DataFrame) -> DataFrame:
    """Per ten-year age band (40 covers 40-49): customers, spend, spend per customer, mean score."""
    band = (F.floor(F.col("current_age") / AGE_BAND_WIDTH) * AGE_BAND_WIDTH).cast("int")
    return (
        customers.groupBy(band.alias("age_band"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("total_spent").alias("total_spent"),
            F.sum("credit_score").alias("score_sum"),
            F.count("credit_score").alias("score_n"),
        )
        .select(
            "age_band",
            "customers",
            "total_spent",
            safe_ratio("total_spent", "customers").alias("spend_per_customer"),
            mean_of("score_sum", "score_n").alias("avg_credit_score"),
        )
    )


def gender_spend_summary(customers: DataFrame) -> DataFrame:
    """Per gender (trimmed, upper-cased; NULL a group): customers, transactions, spend, means."""
    return (
        customers.groupBy(normalize_text("gender").alias("gender"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("total_transactions").cast("bigint").alias("transactions"),
            F.sum("total_spent").alias("total_spent"),
            F.sum("credit_score").alias("score_sum"),
            F.count("credit_score").alias("score_n"),
        )
        .select(
            "gender",
            "customers",
            "transactions",
            "total_spent",
            safe_ratio("total_spent", "transactions").alias("avg_transaction_value"),
            mean_of("score_sum", "score_n").alias("avg_credit_score"),
        )
    )


def credit_income_ratios(customers: DataFrame) -> DataFrame:
    """Per customer: debt, credit limit and spend relative to yearly income (NULL when income is 0)."""
    return customers.select(
        "client_id",
        "yearly_income",
        "total_debt",
        "total_credit_limit",
        "total_spent",
        safe_ratio("total_debt", "yearly_income").alias("debt_to_income"),
        safe_ratio("total_credit_limit", "yearly_income").alias("credit_to_income"),
        safe_ratio("total_spent", "yearly_income").alias("spend_to_income"),
    )


def _debt_band(ratio: Column) -> Column:
    expr = F.when(ratio.isNull(), F.lit("unknown"))
    for label, low in reversed(DEBT_TO_INCOME_BANDS[1:]):
        expr = expr.when(ratio >= low, F.lit(label))
    return expr.otherwise(F.lit(DEBT_TO_INCOME_BANDS[0][0]))


def debt_to_income_bands(customers: DataFrame) -> DataFrame:
    """Customers grouped by debt-to-income band, with mean credit score and total credit limit."""
    ratios = credit_income_ratios(customers).select("client_id", "debt_to_income")
    joined = customers.select("client_id", "credit_score", "total_credit_limit").join(ratios, "client_id")
    return (
        joined.groupBy(_debt_band(F.col("debt_to_income")).alias("band"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("credit_score").alias("score_sum"),
            F.count("credit_score").alias("score_n"),
            F.sum("total_credit_limit").alias("total_credit_limit"),
        )
        .select(
            "band",
            "customers",
            mean_of("score_sum", "score_n").alias("avg_credit_score"),
            "total_credit_limit",
        )
    )


def income_band_credit_scores(users: DataFrame) -> DataFrame:
    """Per yearly-income band of 25,000 (NULL income its own band): users, mean score, mean debt."""
    band = (F.floor(F.col("yearly_income") / INCOME_BAND_WIDTH) * INCOME_BAND_WIDTH).cast("bigint")
    return (
        users.groupBy(band.alias("income_band"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("credit_score").alias("score_sum"),
            F.count("credit_score").alias("score_n"),
            F.sum("total_debt").alias("debt_sum"),
            F.count("total_debt").alias("debt_n"),
        )
        .select(
            "income_band",
            "customers",
            mean_of("score_sum", "score_n").alias("avg_credit_score"),
            mean_of("debt_sum", "debt_n").alias("avg_total_debt"),
        )
    )


def credit_score_by_age(users: DataFrame) -> DataFrame:
    """Per age: sum and mean credit score, sorted by the sum ascending (ties by age)."""
    return (
        users.where(F.col("current_age").isNotNull())
        .groupBy("current_age")
        .agg(F.sum("credit_score").alias("total_credit_score"), F.count("credit_score").alias("n"))
        .select(
            "current_age",
            F.col("total_credit_score").cast("bigint").alias("total_credit_score"),
            mean_of("total_credit_score", "n").alias("avg_credit_score"),
        )
        .orderBy(F.col("total_credit_score").asc(), F.col("current_age").asc())
    )


def customer_monthly_spend(transactions: DataFrame) -> DataFrame:
    """Per (client, month of transaction): count and spend; clients without a user row included."""
    return (
        transactions.where(F.col("transaction_date").isNotNull())
        .groupBy("client_id", F.trunc("transaction_date", "month").alias("txn_month"))
        .agg(F.count("*").alias("transactions"), F.sum("amount").cast(MONEY_SUM).alias("spend"))
    )


def credit_utilization(users: DataFrame, cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Monthly spend of each processed user against the limits of their credit cards."""
    monthly = customer_monthly_spend(transactions).join(users.select("client_id"), "client_id", "left_semi")
    credit = (
        cards.where(F.col("card_type") == "CREDIT")
        .groupBy("client_id")
        .agg(F.sum("credit_limit").cast(MONEY_SUM).alias("credit_limit"))
    )
    return monthly.join(credit, "client_id", "left").select(
        "client_id",
        "txn_month",
        F.col("spend").alias("month_spend"),
        "credit_limit",
        safe_ratio("spend", "credit_limit").alias("utilization"),
    )


def customers_without_activity(users: DataFrame, cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Processed users with no processed card or no processed transaction."""
    with_cards = cards.select("client_id").distinct().withColumn("has_cards", F.lit(True))
    with_txns = (
        transactions.where(F.col("client_id").isNotNull())
        .select("client_id")
        .distinct()
        .withColumn("has_transactions", F.lit(True))
    )
    flags = (
        users.select("client_id")
        .join(with_cards, "client_id", "left")
        .join(with_txns, "client_id", "left")
        .select(
            "client_id",
            F.coalesce(F.col("has_cards"), F.lit(False)).alias("has_cards"),
            F.coalesce(F.col("has_transactions"), F.lit(False)).alias("has_transactions"),
        )
    )
    return flags.where(~F.col("has_cards") | ~F.col("has_transactions"))


def customer_lifetime_value(customers: DataFrame) -> DataFrame:
    """Customer lifetime value from the curated customer table.

    ``lifetime_value`` is total spend to date (0 for a customer with no
    transactions); ``active_days`` spans first to last transaction,
    inclusive; ``value_per_active_month`` spreads the value over the active
    span in 30-day months (at least one).
    """
    value = F.coalesce(F.col("total_spent"), F.lit(0).cast(MONEY_SUM))
    days = F.datediff("last_transaction_date", "first_transaction_date") + 1
    months = F.greatest(F.ceil(days / F.lit(30.0)), F.lit(1))
    return customers.select(
        "client_id",
        "total_transactions",
        value.cast(MONEY_SUM).alias("lifetime_value"),
        "avg_transaction_value",
        "first_transaction_date",
        "last_transaction_date",
        days.cast("int").alias("active_days"),
        safe_ratio(value, months).alias("value_per_active_month"),
    )


# --------------------------------------------------------------------------- DuckDB statements used as test oracles

_WITH_CUSTOMERS = f"WITH {CLEAN_CTES_SQL}, customers AS ({CUSTOMER_METRICS_SELECT_SQL})"

SPENDING_BY_AGE_SQL = f"""{_WITH_CUSTOMERS}
SELECT current_age, count(*) AS customers, CAST(sum(total_transactions) AS BIGINT) AS transactions,
       sum(total_spent) AS total_spent, CAST(sum(total_spent) AS DOUBLE) / count(*) AS spend_per_customer,
       CAST(sum(total_spent) AS DOUBLE) / nullif(sum(total_transactions), 0) AS spend_per_transaction
FROM customers GROUP BY current_age"""

AGE_BAND_SPENDING_SQL = f"""{_WITH_CUSTOMERS}
SELECT CAST(floor(current_age / 10) * 10 AS INTEGER) AS age_band, count(*) AS customers,
       sum(total_spent) AS total_spent, CAST(sum(total_spent) AS DOUBLE) / count(*) AS spend_per_customer,
       avg(credit_score) AS avg_credit_score
FROM customers GROUP BY 1"""

GENDER_SPEND_SUMMARY_SQL = f"""{_WITH_CUSTOMERS}
SELECT upper(trim(gender)) AS gender, count(*) AS customers, CAST(sum(total_transactions) AS BIGINT) AS transactions,
       sum(total_spent) AS total_spent,
       CAST(sum(total_spent) AS DOUBLE) / nullif(sum(total_transactions), 0) AS avg_transaction_value,
       avg(credit_score) AS avg_credit_score
FROM customers GROUP BY 1"""

CREDIT_INCOME_RATIOS_SQL = f"""{_WITH_CUSTOMERS}
SELECT client_id, yearly_income, total_debt, total_credit_limit, total_spent,
       CAST(total_debt AS DOUBLE) / nullif(CAST(yearly_income AS DOUBLE), 0) AS debt_to_income,
       CAST(total_credit_limit AS DOUBLE) / nullif(CAST(yearly_income AS DOUBLE), 0) AS credit_to_income,
       CAST(total_spent AS DOUBLE) / nullif(CAST(yearly_income AS DOUBLE), 0) AS spend_to_income
FROM customers"""

DEBT_TO_INCOME_BANDS_SQL = f"""{_WITH_CUSTOMERS},
ratios AS (SELECT *, CAST(total_debt AS DOUBLE) / nullif(CAST(yearly_income AS DOUBLE), 0) AS r FROM customers)
SELECT CASE WHEN r IS NULL THEN 'unknown' WHEN r >= 2 THEN '>=2' WHEN r >= 1 THEN '1-2'
            WHEN r >= 0.5 THEN '0.5-1' ELSE '<0.5' END AS band,
       count(*) AS customers, avg(credit_score) AS avg_credit_score, sum(total_credit_limit) AS total_credit_limit
FROM ratios GROUP BY 1"""

INCOME_BAND_CREDIT_SCORES_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT CAST(floor(yearly_income / 25000) * 25000 AS BIGINT) AS income_band, count(*) AS customers,
       avg(credit_score) AS avg_credit_score, avg(CAST(total_debt AS DOUBLE)) AS avg_total_debt
FROM clean_users GROUP BY 1"""

CREDIT_SCORE_BY_AGE_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT current_age, CAST(sum(credit_score) AS BIGINT) AS total_credit_score, avg(credit_score) AS avg_credit_score
FROM clean_users GROUP BY current_age ORDER BY total_credit_score, current_age"""

CUSTOMER_MONTHLY_SPEND_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT client_id, CAST(date_trunc('month', transaction_date) AS DATE) AS txn_month, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS spend
FROM clean_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""

CREDIT_UTILIZATION_SQL = f"""WITH {CLEAN_CTES_SQL},
monthly AS (SELECT client_id, CAST(date_trunc('month', transaction_date) AS DATE) AS txn_month,
                   sum(amount) AS spend
            FROM clean_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2),
credit AS (SELECT client_id, sum(credit_limit) AS lim FROM clean_cards WHERE card_type = 'CREDIT' GROUP BY 1)
SELECT m.client_id, m.txn_month, CAST(m.spend AS DECIMAL(22,2)) AS month_spend,
       CAST(c.lim AS DECIMAL(22,2)) AS credit_limit,
       CAST(m.spend AS DOUBLE) / nullif(CAST(c.lim AS DOUBLE), 0) AS utilization
FROM monthly m LEFT JOIN credit c ON m.client_id = c.client_id
WHERE m.client_id IN (SELECT client_id FROM clean_users)"""

CUSTOMERS_WITHOUT_ACTIVITY_SQL = f"""WITH {CLEAN_CTES_SQL},
flags AS (SELECT client_id,
                 client_id IN (SELECT client_id FROM clean_cards) AS has_cards,
                 client_id IN (SELECT client_id FROM clean_transactions) AS has_transactions
          FROM clean_users)
SELECT * FROM flags WHERE NOT has_cards OR NOT has_transactions"""
