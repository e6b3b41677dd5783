"""Heavy hitters: the values that hold a given share of all rows.

``approx_top_k`` keeps a bounded sketch of frequent items in each task and
merges them. Its estimates are never below the true count and, with this many
tracked items, exceed it by less than 0.03% of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACKED_ITEMS = 10_000


def heavy_hitters(values: DataFrame, column: str, share: float = 0.01,
                  tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Values holding at least ``share`` of all rows (nulls count in the total,
    never as a value): ``value``, ``approx_count``. No rows give no values."""
    # at most 1 / share values can qualify; the margin covers the sketch's error
    most = int(2 / share)
    name = column.replace("`", "``")
    found = values.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(`{name}`, {most}, {tracked}) FILTER (WHERE `{name}` IS NOT NULL)").alias("top"))
    return (found.select("total", F.inline("top").alias("value", "approx_count"))
            .where(F.col("approx_count") >= F.col("total") * share)
            .select("value", "approx_count"))
