"""Menu and basket jobs: basket lines, quantities and costs, the category pivot, roast levels, JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beanline.functions.records import from_json_records, to_json_records
from beanline.operators import joins, reports
from beanline.sources.tables import read_table


def _baskets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_baskets")


def _menu(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "menu_items")


def basket_item_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per basket list element with its 0-based position and the list size."""
    return _baskets(spark, folder).select(
        "order_id", F.posexplode("items").alias("pos", "item_id"), F.size("items").alias("basket_size"))


BASKET_ITEM_EXPLODE_SQL = """
SELECT order_id, CAST(g.pos - 1 AS INT) AS pos, g.item_id, CAST(len(items) AS INT) AS basket_size
FROM order_baskets, LATERAL (SELECT unnest(items) AS item_id, generate_subscripts(items, 1) AS pos) g
"""


def basket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One priced line per basket element found on the menu; repeats stay repeated."""
    return joins.basket_lines(_baskets(spark, folder), _menu(spark, folder))


BASKET_LINES_SQL = """
SELECT b.order_id, m.item_id, m.name, m.category, m.price
FROM (SELECT order_id, unnest(items) AS item_id FROM order_baskets) b JOIN menu_items m ON b.item_id = m.item_id
"""


def basket_line_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Per basket row and distinct known item: quantity, unit price and cost (half-even to cents)."""
    q = joins.basket_quantities(_baskets(spark, folder))
    menu = _menu(spark, folder).select("item_id", F.col("price").alias("unit_price"))
    cost = F.bround(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast("decimal(18,6)"), 2)
    return q.join(menu, "item_id", "inner").select(
        "order_id", "item_id", F.col("quantity").cast("int"), "unit_price", cost.cast("double").alias("cost"))


BASKET_LINE_COST_SQL = """
WITH rows AS (SELECT row_number() OVER () AS rid, order_id, items FROM order_baskets),
e AS (SELECT rid, order_id, unnest(items) AS item_id FROM rows)
SELECT e.order_id, e.item_id, CAST(count(*) AS INT) AS quantity, any_value(m.price) AS unit_price,
       CAST(round_even(CAST(count(*) * any_value(m.price) AS DECIMAL(18,6)), 2) AS DOUBLE) AS cost
FROM e JOIN menu_items m ON e.item_id = m.item_id
GROUP BY e.rid, e.order_id, e.item_id
"""


def basket_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: beverage and food totals (one decimal place) and item counts from basket lines."""
    return reports.category_pivot(joins.basket_lines(_baskets(spark, folder), _menu(spark, folder)))


BASKET_CATEGORY_PIVOT_SQL = """
WITH l AS (
  SELECT b.order_id, m.category, CAST(m.price AS DECIMAL(18,2)) AS price
  FROM (SELECT order_id, unnest(items) AS item_id FROM order_baskets) b JOIN menu_items m ON b.item_id = m.item_id
)
SELECT order_id,
       CAST(round(sum(price) FILTER (WHERE category = 'beverage'), 1) AS DECIMAL(18,1)) AS beverage_category_total,
       count(*) FILTER (WHERE category = 'beverage') AS beverage_items,
       CAST(round(sum(price) FILTER (WHERE category = 'food'), 1) AS DECIMAL(18,1)) AS food_category_total,
       count(*) FILTER (WHERE category = 'food') AS food_items
FROM l GROUP BY order_id
"""

# Roast level names and their numbers, lightest to darkest.
ROAST_LEVELS = (
    ("unknown_roast_level", 0),
    ("ultra_light", 1),
    ("light", 2),
    ("medium_light", 3),
    ("medium", 4),
    ("medium_bold", 5),
    ("bold", 6),
    ("bolder", 7),
    ("burnt", 8),
    ("ruined", 9),
    ("carbon", 10),
)


def roast_level_table(spark: SparkSession) -> DataFrame:
    """The roast-level lookup as an inline table."""
    schema = T.StructType([T.StructField("boldness", T.StringType(), False),
                           T.StructField("boldness_level", T.IntegerType(), False)])
    return spark.createDataFrame(list(ROAST_LEVELS), schema)


def roast_level_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each menu item with the number of its roast level (null when absent or not a known name)."""
    levels = F.broadcast(roast_level_table(spark))  # eleven literal rows
    return _menu(spark, folder).select("item_id", "name", "boldness").join(levels, "boldness", "left").select(
        "item_id", "name", "boldness", "boldness_level")


ROAST_LEVEL_LOOKUP_SQL = """
SELECT m.item_id, m.name, m.boldness, l.level AS boldness_level
FROM menu_items m LEFT JOIN (VALUES ('unknown_roast_level', 0), ('ultra_light', 1), ('light', 2),
  ('medium_light', 3), ('medium', 4), ('medium_bold', 5), ('bold', 6), ('bolder', 7), ('burnt', 8),
  ('ruined', 9), ('carbon', 10)) AS l(name, level) ON m.boldness = l.name
"""

MENU_COLUMNS = ("item_id", "name", "category", "price", "boldness", "points", "vendor", "availability")


def product_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Menu items to camelCase JSON text and back into nested rows, losslessly."""
    menu = _menu(spark, folder).select(*MENU_COLUMNS)
    schema = T.StructType([menu.schema[c] for c in MENU_COLUMNS])
    encoded = to_json_records(menu, list(MENU_COLUMNS), "json").select("item_id", "json")
    decoded = from_json_records(encoded, T.StructType([f for f in schema.fields if f.name != "item_id"]),
                                "json")
    return decoded.select("item_id", "json", *[c for c in MENU_COLUMNS if c != "item_id"])
