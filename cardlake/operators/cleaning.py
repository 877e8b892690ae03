"""Raw records -> processed tables: type, normalise, validate, deduplicate.

Each table has three steps that other modules reuse:

* ``type_*`` converts every raw record to the processed columns without
  dropping any record (quality reports need the rejects);
* ``*_rule_failures`` names the validity rules, each a predicate that is true
  when the record fails it (a rule that cannot be evaluated fails);
* ``clean_*`` keeps the valid records and one survivor per key.

``compat=True`` reproduces the legacy arithmetic where it
differs from its documentation: money loses its minus sign, the chip flag
marks swipe and online payments, and postal codes stay as delivered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.dates import MONTH_NAMES, expiry_flag, month_end, month_name, month_start, parse_event_date
from cardlake.functions.money import parse_money
from cardlake.functions.text import chip_usage, normalize_text, parse_yes_no, postal_code
from cardlake.operators.dedup import keep_first, smallest_row_order
from cardlake.schemas import (
    CARD_COLUMNS,
    RAW_CARDS,
    RAW_TRANSACTIONS,
    RAW_USERS,
    SENSITIVE_CARD_COLUMNS,
    TRANSACTION_COLUMNS,
    USER_COLUMNS,
)

ONLINE = "ONLINE"
CREDIT_SCORE_RANGE = (300, 850)
AGE_RANGE = (0, 100)  # above 0, at most 100


def _extras(raw: DataFrame, declared: Sequence[str], also_drop: Sequence[str] = ()) -> list[str]:
    known = {c.lower() for c in declared} | {c.lower() for c in also_drop}
    return [c for c in raw.columns if c.lower() not in known]


def _orderable(df: DataFrame, columns: Sequence[str]) -> list[str]:
    types = dict(df.dtypes)
    return [c for c in columns if not types[c].startswith("map")]


# --------------------------------------------------------------------------- transactions


def type_transactions(raw: DataFrame, compat: bool = False, keep_raw: Sequence[str] = ()) -> DataFrame:
    """Every raw transaction record with processed columns (no record dropped).

    ``keep_raw`` carries raw columns alongside as ``raw_<name>`` (for example
    the error text or the purchase time of the surviving record).
    """
    extras = _extras(raw, [f.name for f in RAW_TRANSACTIONS.fields])
    return raw.select(
        F.col("id").alias("transaction_id"),
        F.col("client_id"),
        F.col("card_id"),
        parse_money("amount", compat).alias("amount"),
        chip_usage("use_chip", compat).alias("use_chip"),
        F.col("merchant_id"),
        normalize_text("merchant_city").alias("merchant_city"),
        F.coalesce(normalize_text("merchant_state"), F.lit(ONLINE)).alias("merchant_state"),
        postal_code("zip", compat).alias("zip_code"),
        F.col("mcc"),
        parse_event_date("date").alias("transaction_date"),
        F.col("errors").isNotNull().alias("has_error"),
        F.col("received_at"),
        *[F.col(f"`{c}`") for c in extras],
        *[F.col(c).alias(f"raw_{c}") for c in keep_raw],
    )


def transaction_rule_failures() -> dict[str, Column]:
    """Validity rules of processed transactions over ``type_transactions`` output."""
    return {
        "null_id": F.col("transaction_id").isNull(),
        "null_client_id": F.col("client_id").isNull(),
        "amount_not_positive": ~F.coalesce(F.col("amount") > 0, F.lit(False)),
    }


def valid_transactions(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("transaction_id").isNotNull() & F.col("client_id").isNotNull() & (F.col("amount") > 0))


def transaction_survivor_order(df: DataFrame, latest_first: bool = True) -> list[Column]:
    """Survivor order among copies of one id.

    The copy received last wins (it carries corrections); remaining ties keep
    the smallest row by output columns in order, nulls last. Incremental
    loads use ``latest_first=False``: the first copy to arrive wins.
    """
    arrival = F.col("received_at").desc() if latest_first else F.col("received_at").asc()
    rest = [c for c in df.columns if c not in ("transaction_id", "received_at")]
    return [arrival, *smallest_row_order(_orderable(df, rest))]


def clean_transactions(raw: DataFrame, compat: bool = False, keep_raw: Sequence[str] = ()) -> DataFrame:
    """Processed transactions: one row per transaction id among valid records.

    Valid records have an id, a client and a positive amount; rows with
    authorization errors stay. Validation happens before deduplication, so an
    invalid copy can never displace a valid one. The one shuffle is on
    ``transaction_id``.
    """
    valid = valid_transactions(type_transactions(raw, compat, keep_raw))
    return keep_first(valid, ["transaction_id"], transaction_survivor_order(valid))


# --------------------------------------------------------------------------- users


def type_users(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Every raw card-holder record with processed columns (no record dropped)."""
    extras = _extras(raw, [f.name for f in RAW_USERS.fields])
    return raw.select(
        F.col("id").alias("client_id"),
        "current_age",
        "retirement_age",
        "birth_year",
        "birth_month",
        "gender",
        "address",
        "latitude",
        "longitude",
        parse_money("per_capita_income", compat).alias("per_capita_income"),
        parse_money("yearly_income", compat).alias("yearly_income"),
        parse_money("total_debt", compat).alias("total_debt"),
        "credit_score",
        "num_credit_cards",
        month_name("birth_month").alias("birth_month_name"),
        *[F.col(f"`{c}`") for c in extras],
    )


def user_rule_failures() -> dict[str, Column]:
    """Validity rules of processed users; a NULL score or age fails its range rule."""
    low, high = CREDIT_SCORE_RANGE
    age_low, age_high = AGE_RANGE
    return {
        "null_id": F.col("client_id").isNull(),
        "credit_score_range": ~F.coalesce(F.col("credit_score").between(low, high), F.lit(False)),
        "age_range": ~F.coalesce((F.col("current_age") > age_low) & (F.col("current_age") <= age_high), F.lit(False)),
    }


def valid_users(typed: DataFrame) -> DataFrame:
    failed = user_rule_failures()
    return typed.where(~(failed["null_id"] | failed["credit_score_range"] | failed["age_range"]))


def clean_users(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Processed users: one row per client among valid records.

    Unparsable money does not reject a record; a bad birth month only blanks
    its name. Among valid copies of a client the smallest row wins.
    """
    valid = valid_users(type_users(raw, compat))
    rest = [c for c in valid.columns if c != "client_id"]
    return keep_first(valid, ["client_id"], smallest_row_order(_orderable(valid, rest)))


# --------------------------------------------------------------------------- cards


def drop_sensitive(df: DataFrame) -> DataFrame:
    """Remove card numbers and security codes; applied before anything is shown or written."""
    return df.drop(*SENSITIVE_CARD_COLUMNS)


def type_cards(raw: DataFrame, compat: bool = False, as_of: dt.date | str | None = None) -> DataFrame:
    """Every raw card record with processed columns, without sensitive fields."""
    safe = drop_sensitive(raw)
    extras = _extras(safe, [f.name for f in RAW_CARDS.fields], SENSITIVE_CARD_COLUMNS)
    expires = month_end("expires")
    return safe.select(
        F.col("id").alias("card_id"),
        F.col("client_id"),
        normalize_text("card_brand").alias("card_brand"),
        normalize_text("card_type").alias("card_type"),
        expires.alias("expires"),
        parse_yes_no("has_chip").alias("has_chip"),
        F.col("num_cards_issued"),
        parse_money("credit_limit", compat).alias("credit_limit"),
        month_start("acct_open_date").alias("acct_open_date"),
        F.col("year_pin_last_changed"),
        parse_yes_no("card_on_dark_web").alias("card_on_dark_web"),
        expiry_flag(expires, as_of).alias("is_expired"),
        *[F.col(f"`{c}`") for c in extras],
    )


def card_rule_failures() -> dict[str, Column]:
    """Validity rules of processed cards."""
    return {
        "null_id": F.col("card_id").isNull(),
        "null_client_id": F.col("client_id").isNull(),
    }


def valid_cards(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("card_id").isNotNull() & F.col("client_id").isNotNull())


def clean_cards(raw: DataFrame, compat: bool = False, as_of: dt.date | str | None = None) -> DataFrame:
    """Processed cards: one row per (card_id, client_id); expired cards stay.

    ``as_of`` is the date expiry is judged against (default: today).
    """
    valid = valid_cards(type_cards(raw, compat, as_of))
    rest = [c for c in valid.columns if c not in ("card_id", "client_id")]
    return keep_first(valid, ["card_id", "client_id"], smallest_row_order(_orderable(valid, rest)))


__all__ = [
    "CARD_COLUMNS",
    "TRANSACTION_COLUMNS",
    "USER_COLUMNS",
    "card_rule_failures",
    "clean_cards",
    "clean_transactions",
    "clean_users",
    "drop_sensitive",
    "transaction_rule_failures",
    "type_cards",
    "type_transactions",
    "type_users",
    "user_rule_failures",
    "valid_cards",
    "valid_transactions",
    "valid_users",
]


# --------------------------------------------------------------------------- DuckDB statements used as test oracles
#
# Independent statements of the processed tables over the raw tables
# registered as views, used by the tests as an oracle. DuckDB upper-cases
# 'ß' to 'ẞ' where Spark (like Java and Python) gives 'SS', hence the
# replace before upper.


def _sql_upper_trim(c: str) -> str:
    return f"upper(replace(trim({c}), 'ß', 'SS'))"


def _sql_money(c: str, compat: bool = False) -> str:
    digits = f"regexp_replace({c}, '[^0-9.]', '', 'g')"
    if compat:
        return f"TRY_CAST({digits} AS DECIMAL(12,2))"
    ok = (
        f"regexp_full_match({digits}, '[0-9]*\\.?[0-9]*') AND regexp_matches({digits}, '[0-9]') "
        f"AND length(split_part({digits}, '.', 1)) <= 10"
    )
    sign = f"CASE WHEN strpos({c}, '-') > 0 OR strpos({c}, '(') > 0 THEN -1 ELSE 1 END"
    return f"CASE WHEN {ok} THEN {sign} * TRY_CAST({digits} AS DECIMAL(12,2)) END"


def _sql_event_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS DATE) END"
    )


def _sql_card_month(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '(0[1-9]|1[0-2])/[0-9]{{4}}') "
        f"THEN make_date(CAST(split_part({c}, '/', 2) AS INTEGER), CAST(split_part({c}, '/', 1) AS INTEGER), 1) END"
    )


def _sql_order(columns: Sequence[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in columns)


def _typed_transactions_sql(compat: bool) -> str:
    if compat:
        chip = (
            "CASE WHEN upper(use_chip) IN ('SWIPE TRANSACTION', 'ONLINE TRANSACTION') THEN 'Yes' "
            "WHEN upper(use_chip) = 'NULL' THEN 'No' END"
        )
        zip_code = "coalesce(zip, 'ONLINE')"
    else:
        chip = (
            "CASE WHEN upper(use_chip) = 'CHIP TRANSACTION' THEN 'Yes' "
            "WHEN upper(use_chip) IN ('SWIPE TRANSACTION', 'ONLINE TRANSACTION') THEN 'No' END"
        )
        z = "regexp_replace(zip, '\\.0$', '')"
        zip_code = f"coalesce(CASE WHEN regexp_full_match({z}, '[0-9]{{1,4}}') THEN lpad({z}, 5, '0') ELSE {z} END, 'ONLINE')"
    return f"""SELECT id AS transaction_id, client_id, card_id, {_sql_money('amount', compat)} AS amount,
        {chip} AS use_chip, merchant_id, {_sql_upper_trim('merchant_city')} AS merchant_city,
        coalesce({_sql_upper_trim('merchant_state')}, 'ONLINE') AS merchant_state, {zip_code} AS zip_code, mcc,
        {_sql_event_date('date')} AS transaction_date, errors IS NOT NULL AS has_error, received_at,
        errors AS raw_errors, date AS raw_date
    FROM card_txns"""


def _clean_transactions_sql(compat: bool) -> str:
    rest = [c for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "received_at")] + ["raw_errors", "raw_date"]
    return f"""SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, {_sql_order(rest)}) AS rn
    FROM ({_typed_transactions_sql(compat)})
    WHERE transaction_id IS NOT NULL AND client_id IS NOT NULL AND amount > 0
) WHERE rn = 1"""


def _clean_users_sql(compat: bool) -> str:
    names = " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(MONTH_NAMES, start=1))
    rest = [c for c in USER_COLUMNS if c != "client_id"]
    return f"""SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY {_sql_order(rest)}) AS rn
    FROM (SELECT id AS client_id, current_age, retirement_age, birth_year, birth_month, gender, address,
            latitude, longitude, {_sql_money('per_capita_income', compat)} AS per_capita_income,
            {_sql_money('yearly_income', compat)} AS yearly_income, {_sql_money('total_debt', compat)} AS total_debt,
            credit_score, num_credit_cards, CASE birth_month {names} END AS birth_month_name
          FROM card_holders)
    WHERE client_id IS NOT NULL AND credit_score BETWEEN 300 AND 850 AND current_age > 0 AND current_age <= 100
) WHERE rn = 1"""


def _clean_cards_sql(compat: bool) -> str:
    rest = [c for c in CARD_COLUMNS if c not in ("card_id", "client_id")]
    expires = f"last_day({_sql_card_month('expires')})"
    return f"""SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id, client_id ORDER BY {_sql_order(rest)}) AS rn
    FROM (SELECT id AS card_id, client_id, {_sql_upper_trim('card_brand')} AS card_brand,
            {_sql_upper_trim('card_type')} AS card_type, {expires} AS expires,
            CASE upper(has_chip) WHEN 'YES' THEN true WHEN 'NO' THEN false END AS has_chip, num_cards_issued,
            {_sql_money('credit_limit', compat)} AS credit_limit, {_sql_card_month('acct_open_date')} AS acct_open_date,
            year_pin_last_changed,
            CASE upper(card_on_dark_web) WHEN 'YES' THEN true WHEN 'NO' THEN false END AS card_on_dark_web,
            coalesce({expires} < current_date, false) AS is_expired
          FROM payment_cards)
    WHERE card_id IS NOT NULL AND client_id IS NOT NULL
) WHERE rn = 1"""


# Processed tables as common table expressions, for composing other statements.
# The transaction expression also carries the survivor's raw error text and
# purchase time (raw_errors, raw_date).
TYPED_TRANSACTIONS_SQL = _typed_transactions_sql(compat=False)
CLEAN_CTES_SQL = (
    f"clean_transactions AS ({_clean_transactions_sql(compat=False)}), "
    f"clean_users AS ({_clean_users_sql(compat=False)}), "
    f"clean_cards AS ({_clean_cards_sql(compat=False)})"
)
CLEAN_COMPAT_CTES_SQL = (
    f"clean_transactions AS ({_clean_transactions_sql(compat=True)}), "
    f"clean_users AS ({_clean_users_sql(compat=True)}), "
    f"clean_cards AS ({_clean_cards_sql(compat=True)})"
)

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_CTES_SQL} SELECT {', '.join(TRANSACTION_COLUMNS)} FROM clean_transactions"
CLEAN_TRANSACTIONS_COMPAT_SQL = (
    f"WITH {CLEAN_COMPAT_CTES_SQL} SELECT {', '.join(TRANSACTION_COLUMNS)} FROM clean_transactions"
)
CLEAN_USERS_SQL = f"WITH {CLEAN_CTES_SQL} SELECT {', '.join(USER_COLUMNS)} FROM clean_users"
CLEAN_USERS_COMPAT_SQL = f"WITH {CLEAN_COMPAT_CTES_SQL} SELECT {', '.join(USER_COLUMNS)} FROM clean_users"
CLEAN_CARDS_SQL = f"WITH {CLEAN_CTES_SQL} SELECT {', '.join(CARD_COLUMNS)} FROM clean_cards"
CLEAN_CARDS_COMPAT_SQL = f"WITH {CLEAN_COMPAT_CTES_SQL} SELECT {', '.join(CARD_COLUMNS)} FROM clean_cards"
