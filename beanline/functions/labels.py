"""Order labels.

Two rules exist and they disagree on purpose:

* the threshold rule (``label_orders``): registered and price above the vip
  threshold is ``vip``, registered and above the rush threshold is ``rush``,
  anything else ``normal``;
* the user-function rule (``order_label``): an unknown customer is ``normal``,
  otherwise above the vip threshold is ``vip`` and everything else ``rush``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "unknown"
VIP_THRESHOLD = 6.0
RUSH_THRESHOLD = 4.0


def fill_unknown(df: DataFrame, column: str = "customer_id", value: str = UNKNOWN) -> DataFrame:
    """Replace nulls in a text column with a marker word; other values stay."""
    return df.na.fill(value, [column])


def is_registered(customer: str | Column = "customer_id") -> Column:
    col = F.col(customer) if isinstance(customer, str) else customer
    return col != F.lit(UNKNOWN)


def threshold_label(registered: Column, price: Column, vip: float = VIP_THRESHOLD,
                    rush: float | None = RUSH_THRESHOLD) -> Column:
    """``vip`` / ``rush`` / ``normal`` from registration and thresholds; null price is never above."""
    label = F.when(registered & (price > F.lit(vip)), "vip")
    if rush is None:
        label = label.when(registered, "rush")
    else:
        label = label.when(registered & (price > F.lit(rush)), "rush")
    return label.otherwise("normal")


def label_orders(df: DataFrame, vip: float = VIP_THRESHOLD, rush: float = RUSH_THRESHOLD,
                 customer: str = "customer_id", price: str = "price") -> DataFrame:
    """Fill unknown customers, then add ``is_registered`` and the threshold ``label``."""
    filled = fill_unknown(df, customer)
    reg = is_registered(customer)
    return filled.withColumn("is_registered", reg).withColumn(
        "label", threshold_label(reg, F.col(price), vip, rush))


def user_rule_label(customer: Column, price: Column, vip: float = VIP_THRESHOLD) -> Column:
    """The user-function rule as a built-in expression (the fast path for pipelines)."""
    unknown = customer.isNull() | (customer == F.lit(UNKNOWN))
    return F.when(unknown, "normal").when(price > F.lit(vip), "vip").otherwise("rush")


def _label_series(customer: pd.Series, price: pd.Series, vip: float = VIP_THRESHOLD) -> pd.Series:
    known = customer.notna() & (customer != UNKNOWN)
    above = price.astype("float64").gt(vip).fillna(False).astype(bool)
    out = pd.Series("rush", index=customer.index, dtype=object)
    out[above] = "vip"
    out[~known.astype(bool)] = "normal"
    return out


@F.pandas_udf(T.StringType())
def order_label(customer_id: pd.Series, price: pd.Series) -> pd.Series:
    """Vectorised user function: unknown customers ``normal``, else ``vip`` above 6.0, else ``rush``."""
    return _label_series(customer_id, price)


def register_order_label(spark: SparkSession, name: str = "order_label") -> str:
    """Register the user function for SQL in this session only."""
    spark.udf.register(name, order_label)
    return name


def catalog_label_function_sql(qualified_name: str, vip: float = VIP_THRESHOLD) -> str:
    """DDL of a persistent SQL function with the user-function rule, shared by all sessions."""
    return (
        f"CREATE FUNCTION IF NOT EXISTS {qualified_name}(customer_id STRING, price FLOAT) "
        f"RETURNS STRING "
        f"RETURN CASE WHEN customer_id IS NULL OR customer_id = '{UNKNOWN}' THEN 'normal' "
        f"WHEN price > {vip} THEN 'vip' ELSE 'rush' END"
    )
