"""A small hand-written delivery of raw records, with its expected results.

All values are made up for the tests. The rows cover repeated records, a
corrected re-send, missing keys, a refund, a zero amount, an unknown card, a
shared card id and an expired card.
"""

from __future__ import annotations

import datetime as dt

from cardlake.schemas import RAW_CARDS, RAW_TRANSACTIONS, RAW_USERS

AS_OF = "2020-03-31"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


USERS = [
    (1, 30, 65, 1990, 1, "Female", "1 Elm St", 42.3, -71.0, "$20,000", "$50,000", "$10,000", 700, 2),
    (1, 30, 65, 1990, 1, "Female", "1 Elm St", 42.3, -71.0, "$20,000", "$50,000", "$10,000", 700, 2),
    (2, 30, 66, 1990, 12, "Male", "2 Oak St", 40.0, -74.0, "$15000", "$40000", "$0", 300, 1),
    (3, 100, 67, 1920, 13, "Female", "3 Pine St", 30.2, -97.7, "$30000", "$0", "$500", 850, 0),
    (4, 101, 65, 1919, 5, "Male", "4 Ash St", 0.0, 0.0, "$1", "$1", "$1", 700, 0),
    (5, 40, 65, 1980, 5, "Male", "5 Fir St", 0.0, 0.0, "$1", "$1", "$1", 299, 0),
    (None, 40, 65, 1980, 5, "Male", "6 Yew St", 0.0, 0.0, "$1", "$1", "$1", 700, 0),
]

CARDS = [
    (10, 1, " visa ", "Debit", "0000000000000010", "02/2020", "010", "YES", 1, "$1,000", "01/2015", 2015, "No"),
    (11, 1, "Mastercard", "Credit", "0000000000000011", "12/2030", "011", "no", 1, "$2000", "06/2018", 2018, "Yes"),
    (20, 2, "Visa", "debit", "0000000000000020", "03/2020", "020", "maybe", 1, "$500", "03/2019", 2019, "No"),
    (30, None, "Visa", "Debit", "0000000000000030", "03/2025", "030", "YES", 1, "$1", "03/2019", 2019, "No"),
]

TXNS = [
    (100, "2020-01-05 09:30:00", 1, 10, "$10.00", "Swipe Transaction", 7, " boston ", "ma", "2134.0", 5411, None, ts("2020-01-05 10:00:00")),
    (100, "2020-01-05 09:30:00", 1, 10, "$10.00", "Swipe Transaction", 7, " boston ", "ma", "2134.0", 5411, None, ts("2020-01-05 10:00:00")),
    (101, "2020-03-01 10:00:00", 1, 10, "$30.00", "Online Transaction", 8, "ONLINE", None, None, 5815, "Bad CVV", ts("2020-03-01 10:05:00")),
    (102, "2020-02-10 11:00:00", 1, 11, "$-5.00", "Chip Transaction", 7, "Boston", "MA", "2134.0", 5411, None, ts("2020-02-10 11:05:00")),
    (103, "2020-02-11 12:00:00", 1, 11, "$20.00", "Chip Transaction", 7, "Boston", "MA", "2134.0", 5411, "Bad PIN,Technical Glitch", ts("2020-02-11 12:05:00")),
    (104, "2020-02-12 13:00:00", 3, 99, "$7.00", "Swipe Transaction", 9, "Austin", "TX", "73301.0", 5812, None, ts("2020-02-12 13:05:00")),
    (105, "2020-02-13 14:00:00", 1, 10, "$0.00", "Swipe Transaction", 7, "Boston", "MA", "2134.0", 5411, None, ts("2020-02-13 14:05:00")),
    (None, "2020-02-14 15:00:00", 1, 10, "$9.00", "Swipe Transaction", 7, "Boston", "MA", "2134.0", 5411, None, ts("2020-02-14 15:05:00")),
    (106, "2020-02-15 16:00:00", 2, 20, "$50.00", "Chip Transaction", 9, "Austin", "TX", "73301.0", 5812, None, ts("2020-02-15 16:05:00")),
    (106, "2020-02-15 16:00:00", 2, 20, "$55.00", "Chip Transaction", 9, "Austin", "TX", "73301.0", 5812, None, ts("2020-02-20 09:00:00")),
]


def raw_frames(spark):
    return (
        spark.createDataFrame(TXNS, RAW_TRANSACTIONS),
        spark.createDataFrame(USERS, RAW_USERS),
        spark.createDataFrame(CARDS, RAW_CARDS),
    )
