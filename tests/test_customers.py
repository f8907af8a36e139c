"""Identities against a brute-force search, and recommendations on small rows made up for the test."""

import json
import os

import numpy as np
import pandas as pd
import pytest

from martlake.operators.baskets import best_partners, bought_together, recommend
from martlake.plans import customers


def brute_force_people(tables_dir):
    """Person, devices and accounts of each device, by merging sets until no link joins two of them."""
    import duckdb
    con, seen = duckdb.connect(), []
    for (line,) in con.execute(f"SELECT line FROM '{tables_dir}/app_log.parquet'").fetchall():
        try:
            log = json.loads(line or "null")
        except ValueError:
            continue
        if isinstance(log, dict) and str(log.get("ts", "")).isdigit():
            common = log.get("common") or {}
            seen.append((common.get("mid"), common.get("uid")))
    seen += con.execute(f"SELECT mid, uid FROM '{tables_dir}/dau_history.parquet'").fetchall()
    group = {}
    for mid, uid in seen:
        if mid:
            group.setdefault(("mid", mid), {("mid", mid)})
            if uid:
                one, two = group[("mid", mid)], group.setdefault(("uid", uid), {("uid", uid)})
                if one is not two:
                    one |= two
                    for node in two:
                        group[node] = one
    out = set()
    for (kind, mid), members in group.items():
        if kind == "mid":
            mids = [m for k, m in members if k == "mid"]
            out.add((mid, min(mids, key=str.encode), len(mids), len(members) - len(mids)))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_people_match_brute_force(spark, data_root, tables):
    path = os.path.join(data_root, tables)
    rows = [tuple(r) for r in customers.person_identities(spark, path).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force_people(path)


def test_recommends_what_is_bought_with_the_users_skus(spark):
    lines = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 11), (3, 10), (3, 12), (4, 13)],
                                  "order_id long, sku_id long")
    bought = spark.createDataFrame([(7, 10), (7, 10), (8, 13), (9, 11)], "user_id long, sku_id long")
    viewed = spark.createDataFrame([(8, 12), (7, 10)], "user_id long, sku_id long")
    rows = recommend(bought, viewed, bought_together(lines)).collect()
    assert sorted((r.user_id, r.rank, r.sku_id) for r in rows) == [(7, 1, 11), (7, 2, 12), (8, 1, 10), (9, 1, 10)]


def test_every_partner_of_a_sku_counts(spark):
    lines = spark.createDataFrame([(i, s) for i in range(1, 2101) for s in (0, i)], "order_id long, sku_id long")
    bought = spark.createDataFrame([(7, s) for s in range(2096)], "user_id long, sku_id long")
    rows = recommend(bought, bought.limit(0), bought_together(lines)).collect()
    assert sorted((r["rank"], r.sku_id) for r in rows) == [(i + 1, 2096 + i) for i in range(5)]


def test_scores_of_many_users_are_summed_at_once():
    rng = np.random.default_rng(1)
    alike = np.triu(rng.integers(0, 3, (30, 30)), 1) / 8
    alike += alike.T
    a, b = np.nonzero(alike)
    similar = pd.DataFrame({"sku_id": a, "other": b, "alike": alike[a, b]})
    weight = rng.choice([0, 0, 0, 0.5, 1], (3000, 30))
    user, sku = np.nonzero(weight)
    interest = pd.DataFrame({"user": user, "known": 1, "sku_id": sku, "weight": weight[user, sku], "owned": weight[user, sku] == 1})
    tables = list(best_partners(interest, similar, 4))
    assert len(tables) == 1
    expected = []
    for i, scores in enumerate(np.where(weight == 1, 0, weight @ alike)):
        expected += [(i, s, scores[s]) for s in sorted(np.flatnonzero(scores), key=lambda s: (-scores[s], s))[:4]]
    assert list(tables[0][["user", "sku_id", "score"]].itertuples(index=False, name=None)) == expected


def test_recommendations_on_tables(spark, data_root):
    rows = customers.recommend_skus(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows and len({(r.user_id, r.rank) for r in rows}) == len({(r.user_id, r.sku_id) for r in rows}) == len(rows)
    assert max(r["rank"] for r in rows) == 5
