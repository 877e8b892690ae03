"""The activity forecast: better than plain rankings, calibrated, and blind to what comes after its day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardlake.operators import forecast
from cardlake.plans.jobs import Inputs

SCHEMA = "client_id bigint, day date, n bigint"
DAY = dt.date(2022, 6, 1)


def ranked_right(rows, score):
    """Share of (active, inactive) pairs in which the active customer has the higher score; ties count half."""
    yes, no = ([score(r) for r in rows if r["was_active"] is kind] for kind in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_ranks_and_calibrates_on_transactions(spark, data_dir):
    activity = forecast.daily_activity(Inputs(spark, f"{data_dir}/sf0.1").transactions()).cache()
    as_of = activity.agg(F.max("day")).first()[0] - dt.timedelta(days=90)
    year = activity.where(F.date_diff(F.lit(as_of), "day").between(0, 364)).groupBy("client_id").agg(F.sum("n").alias("year"))
    rows = forecast.customer_activity_forecast(activity).join(year, "client_id", "left").fillna(0, ["year"]).collect()
    assert len(rows) == activity.where(F.col("day") <= F.lit(as_of)).select("client_id").distinct().count()
    share = sum(r["was_active"] for r in rows) / len(rows)
    error = sum((r["p_active"] - r["was_active"]) ** 2 for r in rows) / len(rows)
    assert ranked_right(rows, lambda r: r["p_active"]) >= ranked_right(rows, lambda r: r["year"]) - 0.01
    assert error <= 0.6 * share * (1 - share)


def test_later_transactions_change_no_chance(spark):
    # made-up customers: even ones buy every 20 days, odd ones stopped at some time
    days = [(c, DAY - dt.timedelta(days=k), 1) for c in range(40) for k in range(0 if c % 2 == 0 else 15 * c, 900, 20)]
    later = [(c, DAY + dt.timedelta(days=5), 3) for c in range(0, 60, 3)]
    chances = lambda rows: {r["client_id"]: r for r in forecast.customer_activity_forecast(spark.createDataFrame(rows, SCHEMA), DAY).collect()}
    before, after = chances(days), chances(days + later)
    assert set(before) == set(after) == set(range(40))
    assert all(abs(before[c]["p_active"] - after[c]["p_active"]) < 1e-6 for c in before)
    assert {c for c in after if after[c]["was_active"]} == set(range(0, 40, 3)) and not any(r["was_active"] for r in before.values())
    assert min(before[c]["p_active"] for c in range(0, 40, 2)) > max(before[c]["p_active"] for c in range(11, 40, 2))


def test_short_histories(spark):
    run = lambda rows, as_of=None: [tuple(r) for r in forecast.customer_activity_forecast(spark.createDataFrame(rows, SCHEMA), as_of).collect()]
    assert run([]) == []
    assert run([(1, DAY, 1)]) == []
    assert run([(1, DAY, 1)], DAY) == [(1, False, 0.5)]
    gone = run([(1, DAY - dt.timedelta(days=300), 1), (2, DAY - dt.timedelta(days=300), 1)], DAY)
    assert all(not active and 0 <= p < 0.5 for _, active, p in gone)
