"""Menu items that customers may like, from what others with the same purchases have bought."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.operators.dedupe import first_arrival, tasks_for
from beanline.session import stage_table
from beanline.sources.tables import read_table


# Counts that a task keeps in memory at once, 8 bytes each.
TASK_COUNTS = 25_000_000


def _best_of(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score a share of the customers on a share of the items; the ``most`` best new ones of each customer."""

    def score(customers: pa.Table, companions: pa.Table) -> pa.Table:
        found: dict[str, list] = {"customer_id": [], "item_id": [], "score": []}
        if customers.num_rows and companions.num_rows:
            held = np.sort(companions["held"].to_numpy())
            others = companions["others"].combine_chunks()
            flat = others.flatten()
            ids = flat.field("item_id").to_numpy()
            items = np.unique(ids)
            counts = np.zeros((len(held), len(items)), dtype=np.int64)
            rows = np.repeat(np.searchsorted(held, companions["held"].to_numpy()), others.value_lengths().to_numpy())
            counts[rows, np.searchsorted(items, ids)] = flat.field("n").to_numpy()
            lists = customers["items"].combine_chunks()
            ends = np.cumsum(lists.value_lengths().to_numpy())
            bought = lists.flatten().to_numpy()
            for customer, start, end in zip(customers["customer_id"], ends - lists.value_lengths().to_numpy(), ends):
                own = bought[start:end]
                scores = counts[_places(held, own)].sum(axis=0)
                scores[_places(items, own)] = 0
                for _ in range(min(most, len(items))):
                    # Of equal scores the first, which has the least item id.
                    best = scores.argmax()
                    if scores[best] == 0:
                        break
                    found["customer_id"].append(customer.as_py())
                    found["item_id"].append(items[best])
                    found["score"].append(scores[best])
                    scores[best] = 0
        return pa.table(found, schema=pa.schema([("customer_id", pa.string()), ("item_id", pa.int32()), ("score", pa.int64())]))

    return score


def _places(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where the ``wanted`` stand in the sorted ``values``, without those that are missing."""
    at = np.searchsorted(values, wanted)
    at[at == len(values)] = 0
    return at[values[at] == wanted]


def recommend_items(bought: DataFrame, most: int = 5, task_counts: int = TASK_COUNTS) -> DataFrame:
    """The ``most`` best new items per customer, from rows of customer and item.

    A customer's score for an item is the sum, over the items they have, of the number of
    customers who have both. So customers are never paired with each other: items are
    paired within each customer's list, which the menu bounds, and counted over all.
    Customers and items are dealt into shares. A task adds up the counts of one share of
    items for one share of customers, so no row is made for a score that isn't among the best.
    """
    lists = stage_table(bought.groupBy("customer_id").agg(F.collect_set("item_id").alias("items")), "item-lists")
    pairs = lists.select("items", F.explode("items").alias("held")).select("held", F.explode("items").alias("item_id")).where("held < item_id")
    half = stage_table(pairs.groupBy("held", "item_id").agg(F.count(F.lit(1)).alias("n")), "items-together")
    together = half.union(half.select("item_id", "held", "n"))
    n_items = max(together.select("held").distinct().count(), 1)
    item_shares = -(-n_items * n_items // task_counts)
    # Every share of customers gets all counts, so it grows with the menu.
    customer_shares = -(-lists.count() // (25 * n_items)) or 1
    shares = ["item_share", "customer_share"]
    companions = (together.groupBy("held", F.expr(f"pmod(hash(item_id), {item_shares})").alias("item_share"))
                  .agg(F.collect_list(F.struct("item_id", "n")).alias("others"))
                  .withColumn("customer_share", F.explode(F.sequence(F.lit(0), F.lit(customer_shares - 1)))))
    customers = (lists.withColumn("customer_share", F.expr(f"pmod(hash(customer_id), {customer_shares})"))
                 .withColumn("item_share", F.explode(F.sequence(F.lit(0), F.lit(item_shares - 1)))))
    scores = customers.groupBy(*shares).cogroup(companions.groupBy(*shares)).applyInArrow(
        _best_of(most), "customer_id string, item_id int, score bigint")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "item_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("customer_id", "rank", "item_id", "score")


def customer_item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five menu items for each customer whose purchases others share; a basket belongs to its order's first arrival."""
    entries = read_table(spark, folder, "coffee_orders")
    tasks = tasks_for(entries)
    orders = first_arrival(entries.repartition(tasks, "order_id")).where("customer_id IS NOT NULL").select("order_id", "customer_id")
    lines = read_table(spark, folder, "order_baskets").repartition(tasks, "order_id").select("order_id", F.explode("items").alias("item_id"))
    known = lines.join(read_table(spark, folder, "menu_items").select("item_id"), "item_id", "left_semi")
    return recommend_items(known.join(orders, "order_id").select("customer_id", "item_id").distinct())


CUSTOMER_ITEM_RECOMMENDATIONS_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, entry_id) AS rn FROM coffee_orders) WHERE rn = 1),
l AS (SELECT order_id, unnest(items) AS item_id FROM order_baskets),
b AS (SELECT DISTINCT customer_id, item_id FROM l JOIN o USING (order_id) WHERE customer_id IS NOT NULL AND item_id IN (SELECT item_id FROM menu_items)),
s AS (
  SELECT c.customer_id, i.item_id, count(*) AS score
  FROM b c JOIN b d ON c.item_id = d.item_id AND c.customer_id <> d.customer_id JOIN b i ON i.customer_id = d.customer_id
  WHERE NOT EXISTS (SELECT 1 FROM b h WHERE h.customer_id = c.customer_id AND h.item_id = i.item_id)
  GROUP BY ALL)
SELECT customer_id, CAST(rank AS INT) AS rank, item_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, item_id) AS rank FROM s) WHERE rank <= 5
"""
