"""Which SKUs are bought together, and what to recommend next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

#: So many interests of users meet so many similar pairs in one task.
INTERESTS, PAIRS = 1_000_000, 2_000_000
CELLS = 1_000_000


def bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of SKUs that share an order, with confidence both ways and lift.

    ``lines(order_id, sku_id)`` may repeat rows.  An order's SKUs meet in a join
    on the order, so no order has to fit into one row.
    """
    baskets = lines.select("order_id", "sku_id").where("sku_id is not null").distinct()
    held = baskets.groupBy("sku_id").agg(F.count("order_id").alias("held"))
    a = baskets.select("order_id", F.col("sku_id").alias("sku_a"))
    b = baskets.select("order_id", F.col("sku_id").alias("sku_b"))
    pairs = a.join(b, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(
        F.count("order_id").alias("orders_both"))
    every = lines.agg(F.count_distinct("order_id")).scalar()
    both = F.col("orders_both")
    return (pairs.join(held.toDF("sku_a", "held_a"), "sku_a").join(held.toDF("sku_b", "held_b"), "sku_b")
            .select("sku_a", "sku_b", "orders_both", (both / F.col("held_a")).alias("confidence_ab"),
                    (both / F.col("held_b")).alias("confidence_ba"),
                    (both * every / (F.col("held_a") * F.col("held_b"))).alias("lift")))


def best_partners(interest: pd.DataFrame, similar: pd.DataFrame, n: int) -> Iterator[pd.DataFrame]:
    """The ``n`` best scores of each user over the partners in ``similar``, without SKUs that the user owns.

    Scores of many users are summed at once, as a table of users and partners.
    """
    similar = similar.sort_values("sku_id")
    interest = interest.sort_values(["user", "known"])
    users, owned = interest[["user", "known"]].to_numpy(), interest["owned"].to_numpy(bool)
    user = np.cumsum(np.append(False, (users[1:] != users[:-1]).any(axis=1)))
    partners, column = np.unique(similar["other"].to_numpy(), return_inverse=True)
    skus, alike = similar["sku_id"].to_numpy(), similar["alike"].to_numpy()
    mine, weight = interest["sku_id"].to_numpy(), interest["weight"].to_numpy()
    first, last = np.searchsorted(skus, mine), np.searchsorted(skus, mine, "right")
    place = np.minimum(np.searchsorted(partners, mine), len(partners) - 1)
    owned &= partners[place] == mine
    step = max(1, CELLS // len(partners))
    for start in range(0, user[-1] + 1, step):
        rows = slice(*np.searchsorted(user, [start, start + step]))
        row, counts = user[rows] - start, (last - first)[rows]
        at = np.arange(counts.sum()) + np.repeat(first[rows] - np.cumsum(counts) + counts, counts)
        scores = np.bincount(np.repeat(row, counts) * len(partners) + column[at], np.repeat(weight[rows], counts) * alike[at],
                             (row[-1] + 1) * len(partners)).reshape(-1, len(partners))
        scores[row[owned[rows]], place[rows][owned[rows]]] = 0
        found, rounded = scores > 0, scores.round(9)
        if len(partners) > n:
            found &= rounded >= np.partition(rounded, -n, axis=1)[:, -n:].min(axis=1, keepdims=True)
        who, what = np.nonzero(found)
        order = np.lexsort((what, -rounded[who, what], who))
        who, what = who[order], what[order]
        kept = np.arange(len(who)) - np.searchsorted(who, who) < n
        who, what = who[kept], what[kept]
        names = users[np.searchsorted(user, who + start)]
        yield pd.DataFrame({"user": names[:, 0], "known": names[:, 1], "sku_id": partners[what], "score": rounded[who, what]})


def recommend(bought: DataFrame, viewed: DataFrame, pairs: DataFrame, n: int = 5, view_weight: float = 0.3) -> DataFrame:
    """The ``n`` SKUs each user is most likely to buy next, best first, none that they already bought.

    A SKU scores the sum of its similarity to each SKU the user bought, or
    viewed (counted ``view_weight``).  Similarity is the cosine of two SKUs'
    orders, the root of the product of both confidences in ``pairs`` (see
    :func:`bought_together`), all of which count; they are read several times.
    ``bought`` and ``viewed`` hold ``(user_id, sku_id)``.  Users whose SKUs were
    only ever bought alone get no rows.

    Users and partners are each dealt into blocks, and each two blocks meet in a
    task, which sums the scores.  Only the best of each user leave it.
    """
    ship_package(pairs.sparkSession)
    alike = F.sqrt(F.col("confidence_ab") * F.col("confidence_ba")).alias("alike")
    similar = pairs.select(F.col("sku_a").alias("sku_id"), F.col("sku_b").alias("other"), alike).union(
        pairs.select("sku_b", "sku_a", alike))
    interest = bought.select("user_id", "sku_id", F.lit(1.0).alias("weight"), F.col("user_id").isNotNull().alias("owned")).union(
        viewed.select("user_id", "sku_id", F.lit(view_weight), F.lit(False))).where("sku_id is not null")
    known = F.col("user_id").isNotNull().cast("long")
    interest = interest.groupBy(F.coalesce("user_id", F.lit(0)).cast("long").alias("user"), known.alias("known"), "sku_id").agg(
        F.max("weight").alias("weight"), F.max("owned").alias("owned"))
    blocks = interest.count() // INTERESTS + 4
    parts = similar.count() // PAIRS + 4
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    interest = interest.withColumn("block", F.pmod(F.xxhash64("user"), F.lit(blocks))).withColumn("part", every(parts))
    similar = similar.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(parts))).withColumn("block", every(blocks))

    def meet(mine: pd.DataFrame, partners: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or partners.empty:
            return pd.DataFrame({"user": [], "known": [], "sku_id": [], "score": []})
        return pd.concat(best_partners(mine, partners, n))

    scores = interest.groupBy("block", "part").cogroup(similar.groupBy("block", "part")).applyInPandas(
        meet, "user long, known long, sku_id long, score double")
    scores = scores.select(F.when(F.col("known") == 1, F.col("user")).alias("user_id"), "sku_id", "score")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "sku_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "user_id", "rank", "sku_id", "score")
