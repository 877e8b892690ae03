"""Declared schemas of the raw tables and the processed column orders.

Raw files are bound to these schemas by column name (see
``sources.tables.enforce_schema``); columns not declared here pass through.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("amount", T.StringType()),
        T.StructField("use_chip", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_city", T.StringType()),
        T.StructField("merchant_state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("errors", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RAW_USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("current_age", T.IntegerType()),
        T.StructField("retirement_age", T.IntegerType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("birth_month", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("per_capita_income", T.StringType()),
        T.StructField("yearly_income", T.StringType()),
        T.StructField("total_debt", T.StringType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("num_credit_cards", T.IntegerType()),
    ]
)

RAW_CARDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("card_brand", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("card_number", T.StringType()),
        T.StructField("expires", T.StringType()),
        T.StructField("cvv", T.StringType()),
        T.StructField("has_chip", T.StringType()),
        T.StructField("num_cards_issued", T.IntegerType()),
        T.StructField("credit_limit", T.StringType()),
        T.StructField("acct_open_date", T.StringType()),
        T.StructField("year_pin_last_changed", T.IntegerType()),
        T.StructField("card_on_dark_web", T.StringType()),
    ]
)

MCC_CODES = T.StructType(
    [
        T.StructField("mcc", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("category_group", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "card_txns": RAW_TRANSACTIONS,
    "card_holders": RAW_USERS,
    "payment_cards": RAW_CARDS,
    "mcc_codes": MCC_CODES,
}

# Card fields that must never reach a published output.
SENSITIVE_CARD_COLUMNS = ("card_number", "cvv")

TRANSACTION_COLUMNS = [
    "transaction_id",
    "client_id",
    "card_id",
    "amount",
    "use_chip",
    "merchant_id",
    "merchant_city",
    "merchant_state",
    "zip_code",
    "mcc",
    "transaction_date",
    "has_error",
    "received_at",
]

USER_COLUMNS = [
    "client_id",
    "current_age",
    "retirement_age",
    "birth_year",
    "birth_month",
    "gender",
    "address",
    "latitude",
    "longitude",
    "per_capita_income",
    "yearly_income",
    "total_debt",
    "credit_score",
    "num_credit_cards",
    "birth_month_name",
]

CARD_COLUMNS = [
    "card_id",
    "client_id",
    "card_brand",
    "card_type",
    "expires",
    "has_chip",
    "num_cards_issued",
    "credit_limit",
    "acct_open_date",
    "year_pin_last_changed",
    "card_on_dark_web",
    "is_expired",
]

PROCESSED_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("use_chip", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_city", T.StringType()),
        T.StructField("merchant_state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("has_error", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
