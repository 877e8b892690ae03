"""Data quality: rule counts, quarantined records, column profiles and reconciliations.

Row rules are the same predicates the cleaning step filters on
(``cleaning.*_rule_failures``), so reports and cleaning cannot drift apart.
Every report is a handful of single-pass aggregations whose one-row results
are turned into rows with ``stack`` and combined with ``unionByName``; no
result is collected to the driver and no cross join is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions.dates import EVENT_TIME_FORMAT, event_time_utc, utc_date
from cardlake.functions.money import MONEY_SUM
from cardlake.functions.ratios import safe_ratio
from cardlake.operators import cleaning
from cardlake.operators.cleaning import CLEAN_CTES_SQL
from cardlake.schemas import SENSITIVE_CARD_COLUMNS

SPEND_TOTAL = T.DecimalType(32, 2)


def _stack_rules(one_row: DataFrame, table: str, rules: list[str], checked: str) -> DataFrame:
    pairs = ", ".join(f"'{name}', `{name}`" for name in rules)
    return one_row.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(rules)}, {pairs}) AS (rule, rows_failed)",
        f"`{checked}` AS rows_checked",
    ).select("table_name", "rule", F.col("rows_checked").cast("bigint"), F.col("rows_failed").cast("bigint"))


def row_rule_counts(typed: DataFrame, table: str, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule: all records checked, records failing it."""
    one = typed.agg(F.count("*").alias("__checked"), *[F.count_if(p).alias(n) for n, p in rules.items()])
    return _stack_rules(one, table, list(rules), "__checked")


def raw_rule_counts(
    typed: DataFrame, processed: DataFrame, table: str, failures: Mapping[str, Column], more: Mapping[str, Column], duplicate_rule: str
) -> DataFrame:
    """One row per rule, from one pass over the raw records.

    ``failures`` are the rules that cleaning rejects by and ``more`` are only
    reported. The duplicate rule looks at valid records: those beyond one per key
    are the valid ones that ``processed`` does not keep.
    """
    rules = {**failures, **more}
    counts = {"__checked": F.count("*"), "__valid": F.count_if(~_any(failures)), **{n: F.count_if(p) for n, p in rules.items()}}
    raw = typed.agg(*[c.alias(n) for n, c in counts.items()], F.lit(0).alias("__kept"))
    kept = processed.agg(F.count("*").alias("__kept")).select(*[F.lit(0).alias(n) for n in counts], "__kept")
    one = raw.unionByName(kept).agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in [*counts, "__kept"]])
    rows = [f"'{n}', __checked, `{n}`" for n in rules] + [f"'{duplicate_rule}', __valid, __valid - __kept"]
    return one.selectExpr(f"'{table}' AS table_name", f"stack({len(rows)}, {', '.join(rows)}) AS (rule, rows_checked, rows_failed)")


def orphan_totals(transactions: DataFrame, users: DataFrame, cards: DataFrame) -> DataFrame:
    """One row: processed transactions and those without a processed user or card, by count and spend.

    Transactions are summed up per client and card before they meet the ids,
    so a heavy client costs one row per card.
    """
    per_pair = transactions.groupBy("client_id", "card_id").agg(F.count("*").alias("__n"), F.sum("amount").alias("__spend"))
    flagged = orphan_flags(per_pair, users, cards)
    total = lambda value, flag: F.coalesce(F.sum(F.when(F.col(flag), F.col(value))), F.lit(0))
    return flagged.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("__checked"),
        total("__n", "missing_user").alias("orphan_client"),
        total("__n", "missing_card").alias("orphan_card"),
        F.sum(F.when(F.col("missing_user"), F.col("__spend"))).alias("orphan_client_spend"),
        F.sum(F.when(F.col("missing_card"), F.col("__spend"))).alias("unknown_card_spend"),
    )


def orphan_flags(transactions: DataFrame, users: DataFrame, cards: DataFrame) -> DataFrame:
    """Processed transactions with ``missing_user`` and ``missing_card`` flags.

    Keys are de-duplicated before the joins, so each side of each join has
    one row per key and the fact table keeps its row count.
    """
    user_ids = users.select("client_id").distinct().withColumn("__user", F.lit(True))
    card_ids = cards.select("card_id").distinct().withColumn("__card", F.lit(True))
    return (
        transactions.join(user_ids, "client_id", "left")
        .join(card_ids, "card_id", "left")
        .withColumn("missing_user", F.col("__user").isNull())
        .withColumn("missing_card", F.col("__card").isNull())
        .drop("__user", "__card")
    )


def shared_card_flags(cards: DataFrame) -> DataFrame:
    """Processed cards with ``shared_id``: their card id belongs to several clients."""
    owners = cards.groupBy("card_id").agg(F.count_distinct("client_id").alias("__owners"))
    return cards.join(owners, "card_id", "left").withColumn("shared_id", F.col("__owners") > 1).drop("__owners")


def data_quality_report(
    raw_transactions: DataFrame,
    raw_users: DataFrame,
    raw_cards: DataFrame,
    transactions: DataFrame,
    users: DataFrame,
    cards: DataFrame,
) -> DataFrame:
    """Rows checked and failed per (raw table, rule), with the failed share.

    Takes the raw tables and the processed ones made from them. Row rules look
    at every raw record (a rule that cannot be evaluated fails); duplicate rules
    at valid records; orphan and sharing rules at processed rows.
    """
    report = (
        raw_rule_counts(
            cleaning.type_transactions(raw_transactions),
            transactions,
            "card_txns",
            cleaning.transaction_rule_failures(),
            {"bad_date": F.col("transaction_date").isNull()},
            "duplicate_id",
        )
        .unionByName(_stack_rules(orphan_totals(transactions, users, cards), "card_txns", ["orphan_client", "orphan_card"], "__checked"))
        .unionByName(
            raw_rule_counts(
                cleaning.type_users(raw_users),
                users,
                "card_holders",
                cleaning.user_rule_failures(),
                {"bad_birth_month": ~F.coalesce(F.col("birth_month").between(1, 12), F.lit(False))},
                "duplicate_id",
            )
        )
        .unionByName(
            raw_rule_counts(
                cleaning.type_cards(raw_cards), cards, "payment_cards", cleaning.card_rule_failures(), {"bad_expires": F.col("expires").isNull()}, "duplicate_key"
            )
        )
        .unionByName(row_rule_counts(shared_card_flags(cards), "payment_cards", {"shared_card_id": F.col("shared_id")}))
    )
    return report.withColumn("failed_share", F.coalesce(safe_ratio("rows_failed", "rows_checked"), F.lit(0.0)))


def _failed_rules(rules: Mapping[str, Column]) -> Column:
    names = sorted(rules)
    return F.array_compact(F.array(*[F.when(rules[n], F.lit(n)) for n in names]))


def rejected_rows(
    raw_transactions: DataFrame, raw_users: DataFrame, raw_cards: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Every raw record a validity rule rejects, with its failed rules in ascending order.

    Duplicates are not rejects. Card numbers and security codes are dropped
    before anything else, so no sensitive field can reach the quarantine.
    """

    def rejects(typed: DataFrame, table: str, record: str, client: str, rules: Mapping[str, Column]) -> DataFrame:
        return (
            typed.select(
                F.lit(table).alias("table_name"),
                F.col(record).alias("record_id"),
                F.col(client).alias("client_id"),
                _failed_rules(rules).alias("failed_rules"),
            )
            .where(F.size("failed_rules") > 0)
        )

    return (
        rejects(
            cleaning.type_transactions(raw_transactions),
            "card_txns",
            "transaction_id",
            "client_id",
            cleaning.transaction_rule_failures(),
        )
        .unionByName(
            rejects(cleaning.type_users(raw_users), "card_holders", "client_id", "client_id", cleaning.user_rule_failures())
        )
        .unionByName(
            rejects(
                cleaning.type_cards(cleaning.drop_sensitive(raw_cards), as_of=as_of),
                "payment_cards",
                "card_id",
                "client_id",
                cleaning.card_rule_failures(),
            )
        )
    )


def _any(rules: Mapping[str, Column]) -> Column:
    out = F.lit(False)
    for predicate in rules.values():
        out = out | predicate
    return out


def _balance_part(typed: DataFrame, valid: DataFrame, table: str, keys: list[str], rules: Mapping[str, Column]):
    raw_part = typed.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(_any(rules)).alias("rejected_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        "raw_rows",
        F.lit(0).cast("bigint").alias("kept_rows"),
        "rejected_rows",
        F.lit(0).cast("bigint").alias("duplicate_rows"),
    )
    key_part = (
        valid.groupBy(*keys)
        .count()
        .agg(F.count("*").alias("kept_rows"), F.sum(F.col("count") - 1).alias("duplicate_rows"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(0).cast("bigint").alias("raw_rows"),
            "kept_rows",
            F.lit(0).cast("bigint").alias("rejected_rows"),
            F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        )
    )
    return raw_part.unionByName(key_part)


def row_count_reconciliation(
    raw_transactions: DataFrame, raw_users: DataFrame, raw_cards: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Per raw table: raw = kept + rejected + duplicate records, and whether that holds.

    Kept rows are the distinct keys among valid records, which is exactly the
    processed table's row count since cleaning keeps one row per key.
    """
    txn = cleaning.type_transactions(raw_transactions)
    usr = cleaning.type_users(raw_users)
    crd = cleaning.type_cards(raw_cards, as_of=as_of)
    parts = (
        _balance_part(
            txn, cleaning.valid_transactions(txn), "card_txns", ["transaction_id"], cleaning.transaction_rule_failures()
        )
        .unionByName(_balance_part(usr, cleaning.valid_users(usr), "card_holders", ["client_id"], cleaning.user_rule_failures()))
        .unionByName(
            _balance_part(crd, cleaning.valid_cards(crd), "payment_cards", ["card_id", "client_id"], cleaning.card_rule_failures())
        )
    )
    totals = parts.groupBy("table_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("raw_rows", "kept_rows", "rejected_rows", "duplicate_rows")]
    )
    return totals.withColumn(
        "balanced", F.col("raw_rows") == F.col("kept_rows") + F.col("rejected_rows") + F.col("duplicate_rows")
    )


def orphan_transactions(transactions: DataFrame, users: DataFrame, cards: DataFrame) -> DataFrame:
    """Processed transactions whose client has no processed user or whose card has no processed card."""
    return (
        orphan_flags(transactions.select("transaction_id", "client_id", "card_id", "amount"), users, cards)
        .where(F.col("missing_user") | F.col("missing_card"))
        .select("transaction_id", "client_id", "card_id", "amount", "missing_user", "missing_card")
    )


def curated_spend_reconciliation(
    transactions: DataFrame, merchants: DataFrame, customers: DataFrame, users: DataFrame, cards: DataFrame
) -> DataFrame:
    """One row: processed spend against the curated tables, with orphan spend explained.

    ``merchant_matches``: merchant spend equals processed spend.
    ``customer_matches``: customer spend plus spend of transactions without a
    processed user equals processed spend.
    """
    names = ["clean_spend", "merchant_spend", "customer_spend", "orphan_client_spend", "unknown_card_spend"]

    def part(df: DataFrame, **values: Column) -> DataFrame:
        cols = [values.get(n, F.lit(None)).cast(SPEND_TOTAL).alias(n) for n in names]
        return df.agg(*cols)

    orphans = orphan_totals(transactions, users, cards)
    combined = (
        part(transactions, clean_spend=F.sum("amount"))
        .unionByName(part(merchants, merchant_spend=F.sum("total_spend")))
        .unionByName(part(customers, customer_spend=F.sum("total_spent")))
        .unionByName(
            part(
                orphans,
                orphan_client_spend=F.sum("orphan_client_spend"),
                unknown_card_spend=F.sum("unknown_card_spend"),
            )
        )
    )
    totals = combined.agg(*[F.sum(n).cast(SPEND_TOTAL).alias(n) for n in names])
    zero = F.lit(0).cast(SPEND_TOTAL)

    def z(n: str) -> Column:
        return F.coalesce(F.col(n), zero)

    return totals.select(
        *names,
        (z("merchant_spend") == z("clean_spend")).alias("merchant_matches"),
        (z("customer_spend") + z("orphan_client_spend") == z("clean_spend")).alias("customer_matches"),
    )


def conflicting_duplicates(raw_transactions: DataFrame) -> DataFrame:
    """Raw transaction ids delivered more than once, and whether the copies disagree.

    Two steps keep the shuffle small: identical copies collapse to one
    version row per id first, then versions roll up per id.
    """
    compared = [c for c in raw_transactions.columns if c not in ("id", "received_at")]
    versions = (
        raw_transactions.where(F.col("id").isNotNull())
        .groupBy("id", *compared)
        .agg(
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return (
        versions.groupBy("id")
        .agg(
            F.sum("copies").cast("bigint").alias("copies"),
            F.count("*").alias("distinct_versions"),
            F.count_distinct(F.struct("amount")).alias("amount_versions"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
        .where(F.col("copies") >= 2)
    )


def late_arrivals(raw_transactions: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Per month of arrival (UTC): records with a readable purchase time, late ones, worst delay in days."""
    event = event_time_utc("date")
    timed = raw_transactions.select("received_at", event.alias("event_time")).where(F.col("event_time").isNotNull())
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (
        timed.groupBy(F.trunc(utc_date("received_at"), "month").alias("received_month"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(delay > lateness_hours * 3_600_000_000).alias("late_records"),
            F.max(delay).alias("__max_delay"),
        )
        .select(
            "received_month",
            "records",
            "late_records",
            F.floor(F.col("__max_delay") / 86_400_000_000).cast("bigint").alias("max_delay_days"),
        )
    )


def profile_table(df: DataFrame, table: str, skip: tuple[str, ...] = SENSITIVE_CARD_COLUMNS) -> DataFrame:
    """One row per column: type, non-NULL count, mean, sample stddev, min and max as text.

    Mean and spread are for numeric columns only. Sensitive card columns are
    never profiled (their min and max would publish card data). All columns
    are profiled in one pass over the table.
    """
    fields = [f for f in df.schema.fields if f.name not in skip]
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    aggs, names = [], []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        is_num = isinstance(f.dataType, numeric)
        aggs += [
            F.count(c).alias(f"n{i}"),
            (F.avg(c).cast("double") if is_num else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(c).cast("double") if is_num else F.lit(None).cast("double")).alias(f"s{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
        names.append((f.name, f.dataType.simpleString()))
    one = df.agg(*aggs)
    rows = ", ".join(
        f"'{name}', '{dtype}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, (name, dtype) in enumerate(names)
    )
    return one.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(names)}, {rows}) AS (column_name, data_type, non_null_count, mean, stddev, min_value, max_value)",
    )


def profile_raw_tables(raw_transactions: DataFrame, raw_users: DataFrame, raw_cards: DataFrame) -> DataFrame:
    """Column profiles of the three raw tables (card numbers and security codes excluded)."""
    return (
        profile_table(raw_transactions, "card_txns")
        .unionByName(profile_table(raw_users, "card_holders"))
        .unionByName(profile_table(raw_cards, "payment_cards"))
    )


__all__ = [
    "EVENT_TIME_FORMAT",
    "MONEY_SUM",
    "conflicting_duplicates",
    "curated_spend_reconciliation",
    "data_quality_report",
    "late_arrivals",
    "orphan_flags",
    "orphan_transactions",
    "profile_raw_tables",
    "profile_table",
    "rejected_rows",
    "row_count_reconciliation",
    "shared_card_flags",
]


# --------------------------------------------------------------------------- DuckDB statements used as test oracles


_FLAGS = """flagged AS (
    SELECT t.*, t.client_id NOT IN (SELECT client_id FROM clean_users) OR t.client_id IS NULL AS missing_user,
           t.card_id IS NULL OR t.card_id NOT IN (SELECT card_id FROM clean_cards) AS missing_card
    FROM clean_transactions t)"""

ORPHAN_TRANSACTIONS_SQL = f"""WITH {CLEAN_CTES_SQL}, {_FLAGS}
SELECT transaction_id, client_id, card_id, amount, missing_user, missing_card
FROM flagged WHERE missing_user OR missing_card"""

CONFLICTING_DUPLICATES_SQL = """
SELECT id, count(*) AS copies,
       count(DISTINCT (date, client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state, zip,
                       mcc, errors)) AS distinct_versions,
       count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS amount_versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM card_txns WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = """
WITH timed AS (
    SELECT received_at,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS t
    FROM card_txns)
SELECT CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS received_month, count(*) AS records,
       count(*) FILTER (WHERE epoch(received_at) - epoch(timezone('UTC', t)) > 48 * 3600) AS late_records,
       CAST(floor(max(epoch(received_at) - epoch(timezone('UTC', t))) / 86400) AS BIGINT) AS max_delay_days
FROM timed WHERE t IS NOT NULL GROUP BY 1"""

CURATED_SPEND_RECONCILIATION_SQL = f"""WITH {CLEAN_CTES_SQL}, {_FLAGS},
s AS (SELECT CAST(sum(amount) AS DECIMAL(32,2)) AS clean_spend,
             CAST(sum(amount) FILTER (WHERE missing_user) AS DECIMAL(32,2)) AS orphan_client_spend,
             CAST(sum(amount) FILTER (WHERE missing_card) AS DECIMAL(32,2)) AS unknown_card_spend
      FROM flagged),
c AS (SELECT CAST(sum(t.amount) AS DECIMAL(32,2)) AS customer_spend
      FROM clean_users u JOIN clean_transactions t ON u.client_id = t.client_id)
SELECT s.clean_spend, s.clean_spend AS merchant_spend, c.customer_spend, s.orphan_client_spend, s.unknown_card_spend,
       true AS merchant_matches,
       coalesce(c.customer_spend, 0) + coalesce(s.orphan_client_spend, 0) = coalesce(s.clean_spend, 0) AS customer_matches
FROM s, c"""
