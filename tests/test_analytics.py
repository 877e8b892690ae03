"""Analytics without a SQL statement, checked against brute force on the test tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardlake.operators import approx, behavior, graph
from cardlake.plans.jobs import Inputs


@pytest.fixture(scope="module")
def txns(spark, sf001):
    return Inputs(spark, sf001).transactions(keep_raw=("date",)).cache()


@pytest.fixture(scope="module")
def pdf(txns):
    out = txns.toPandas()
    out["amount"] = out["amount"].astype(float)
    return out


def test_running_spend_matches_cumsum(txns, pdf):
    got = behavior.card_running_spend(txns).toPandas().set_index("transaction_id")
    base = pdf.dropna(subset=["card_id", "transaction_date"]).sort_values(["card_id", "transaction_date", "transaction_id"])
    base["rc"] = base.groupby("card_id").cumcount() + 1
    base["rs"] = base.groupby("card_id")["amount"].cumsum()
    base = base.set_index("transaction_id")
    assert len(got) == len(base)
    assert (got.loc[base.index, "running_count"] == base["rc"]).all()
    assert ((got.loc[base.index, "running_spend"].astype(float) - base["rs"]).abs() < 1e-6).all()


def test_gaps_match_shift(txns, pdf):
    got = behavior.transaction_gaps(txns).toPandas().set_index("transaction_id")
    base = pdf.dropna(subset=["card_id", "transaction_date"]).sort_values(["card_id", "transaction_date", "transaction_id"])
    base["prev"] = base.groupby("card_id")["transaction_id"].shift()
    base["prev_date"] = base.groupby("card_id")["transaction_date"].shift()
    base = base.set_index("transaction_id")
    assert (got.loc[base.index, "previous_transaction_id"].fillna(-1) == base["prev"].fillna(-1)).all()
    days = (pd.to_datetime(base["transaction_date"]) - pd.to_datetime(base["prev_date"])).dt.days
    assert (got.loc[base.index, "days_since_previous"].fillna(-1) == days.fillna(-1)).all()


def test_sessions_match_scan(txns, pdf):
    got = behavior.card_usage_sessions(txns).toPandas()
    base = pdf.copy()
    base["t"] = pd.to_datetime(base["raw_date"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    base = base.dropna(subset=["card_id", "t"]).sort_values(["card_id", "t", "transaction_id"])
    gap = base.groupby("card_id")["t"].diff().dt.total_seconds()
    base["sid"] = (gap.isna() | (gap > 1800)).groupby(base["card_id"]).cumsum()
    want = base.groupby(["card_id", "sid"]).agg(n=("transaction_id", "size"), s=("amount", "sum"), start=("t", "min"))
    assert len(got) == len(want)
    assert sorted(got["transactions"].tolist()) == sorted(want["n"].tolist())
    assert math.isclose(got["spend"].astype(float).sum(), want["s"].sum(), rel_tol=1e-9)


def test_sessions_go_on_after_midnight(spark):
    # made-up card uses: (card, time)
    uses = [
        (1, "2020-01-01 23:10:00"), (1, "2020-01-01 23:40:00"), (1, "2020-01-02 00:10:00"), (1, "2020-01-02 00:10:00"), (1, "2020-01-02 00:40:01"),
        (1, "2020-01-02 12:00:00"), (2, "2020-01-01 23:59:59"), (2, "2020-01-02 00:30:00"), (2, "2020-01-05 00:00:00"),
        (3, "2020-01-01 12:00:00"), (3, "2020-01-01 12:30:00"), (3, "no time"), (3, None), (None, "2020-01-01 12:00:00"),
    ]
    df = spark.createDataFrame([(i, card, 1.0, time) for i, (card, time) in enumerate(uses)], "transaction_id long, card_id long, amount double, raw_date string")
    got = behavior.card_usage_sessions(df.withColumn("amount", F.col("amount").cast("decimal(12,2)")))
    found = {(r["card_id"], f"{r['session_start']:%d %H:%M:%S}", f"{r['session_end']:%d %H:%M:%S}", r["transactions"], int(r["spend"])) for r in got.collect()}
    assert found == {
        (1, "01 23:10:00", "02 00:10:00", 4, 4), (1, "02 00:40:01", "02 00:40:01", 1, 1), (1, "02 12:00:00", "02 12:00:00", 1, 1),
        (2, "01 23:59:59", "01 23:59:59", 1, 1), (2, "02 00:30:00", "02 00:30:00", 1, 1), (2, "05 00:00:00", "05 00:00:00", 1, 1),
        (3, "01 12:00:00", "01 12:30:00", 2, 2),
    }


def test_rolling_window(txns, pdf):
    got = behavior.rolling_30day_client_spend(txns).toPandas()
    base = pdf.dropna(subset=["transaction_date"])
    sample = got.sample(50, random_state=1) if len(got) > 50 else got
    for row in sample.itertuples():
        d = pd.Timestamp(row.transaction_date)
        window = base[(base.client_id == row.client_id) & (pd.to_datetime(base.transaction_date) > d - pd.Timedelta(days=30)) & (pd.to_datetime(base.transaction_date) <= d)]
        assert row.transactions_30d == len(window)
        assert math.isclose(float(row.spend_30d), window.amount.sum(), abs_tol=1e-6)


def test_global_rank_equals_rank(spark):
    # made-up values with ties and negatives
    values = [5, 3, 3, -1, 10, 7, 7, 7, 0, 2] * 30 + list(range(100))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = behavior.global_rank(df, F.col("v"), "r", buckets=8).toPandas().set_index("i")["r"]
    want = pd.Series(values).rank(method="min").astype(int)
    assert (got.sort_index().values == want.values).all()


def test_rfm_scores(txns, pdf):
    got = behavior.customer_rfm_segments(txns, "2024-01-01").toPandas().set_index("client_id")
    base = pdf.dropna(subset=["transaction_date"]).groupby("client_id").agg(
        last=("transaction_date", "max"), f=("transaction_id", "size"), m=("amount", "sum")
    )
    base["rec"] = (pd.Timestamp("2024-01-01") - pd.to_datetime(base["last"])).dt.days
    n = len(base)
    score = lambda r: (1 + (5 * (r - 1)) // n).astype(int)
    base["r"] = score(base["rec"].rank(method="min", ascending=False))
    base["f_"] = score(base["f"].rank(method="min"))
    base["m_"] = score(base["m"].round(2).rank(method="min"))
    assert len(got) == n
    assert (got.loc[base.index, "r_score"] == base["r"]).all()
    assert (got.loc[base.index, "f_score"] == base["f_"]).all()
    assert (got.loc[base.index, "m_score"] == base["m_"]).all()


def test_quantiles_within_rank_tolerance(txns, pdf):
    got = approx.approx_amount_quantiles_by_mcc(txns).toPandas()
    for row in got.itertuples():
        group = pdf[pdf.mcc.isna()] if pd.isna(row.mcc) else pdf[pdf.mcc == row.mcc]
        values = sorted(group.amount.tolist())
        n = len(values)
        assert row.transactions == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - float(v)) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_clients_within_five_percent(txns, pdf):
    got = approx.approx_distinct_clients_per_merchant(txns).toPandas().set_index("merchant_id")
    exact = pdf.groupby("merchant_id")["client_id"].nunique()
    assert ((got.loc[exact.index, "approx_clients"] - exact).abs() <= 0.05 * exact).all()


def test_top_merchants(txns, pdf):
    got = approx.approx_top_merchants(txns).toPandas().set_index("merchant_id")
    share = pdf.groupby("merchant_id").size() / len(pdf)
    assert set(share[share >= 0.01].index) <= set(got.index)
    assert (share.loc[got.index] >= 0.009).all()


def test_stratified_sample_bounds_and_repeatable(txns, pdf):
    first = approx.stratified_state_sample(txns, 0.01, seed=7)
    a = first.toPandas()
    b = approx.stratified_state_sample(txns, 0.01, seed=7).toPandas()
    assert sorted(a.transaction_id) == sorted(b.transaction_id)
    assert a.transaction_id.is_unique
    sizes = pdf.groupby("merchant_state").size()
    taken = a.groupby("merchant_state").size().reindex(sizes.index, fill_value=0)
    assert ((taken - 0.01 * sizes).abs() <= 3 * (0.01 * sizes) ** 0.5 + 1).all()


def test_stratified_sample_with_a_hot_stratum(spark):
    # made-up rows: one stratum holds most of them
    df = spark.createDataFrame([(i, "HOT" if i % 10 else "COLD") for i in range(5000)], "id long, s string")
    out = approx.stratified_sample(df, "s", "id", 0.1, seed=3).toPandas()
    assert out.s.value_counts().to_dict() == {"HOT": 450, "COLD": 50}


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    # made-up edges: a long chain, a star and a few separate pairs
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, j) for j in range(101, 120)] + [(200, 201), (300, 301), (301, 302)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == union_find(pairs)


def test_linked_client_groups(spark, sf001):
    inp = Inputs(spark, sf001)
    cards, txns = inp.cards().toPandas(), inp.transactions().toPandas()
    owners = set(map(tuple, cards[["card_id", "client_id"]].values.tolist()))
    known = {c for c, _ in owners}
    used = {(c, k) for c, k in txns[["card_id", "client_id"]].dropna().astype("int64").values.tolist() if c in known}
    attached = defaultdict(set)
    for c, k in owners | used:
        attached[c].add(k)
    pairs = [(min(ks), k) for ks in attached.values() if len(ks) > 1 for k in ks]
    comp = union_find(pairs)
    got = graph.linked_client_groups(inp.cards(), inp.transactions()).toPandas().set_index("client_id")
    members = {k: v for k, v in comp.items()}
    assert set(got.index) == set(members)
    assert all(got.loc[k, "group_id"] == v for k, v in members.items())
