"""Line totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_total(quantity: str = "quantity", price: str = "price") -> Column:
    """quantity x price as a double; null when either is null, NaN propagates."""
    return F.col(quantity).cast("double") * F.col(price).cast("double")


def with_line_total(sales: DataFrame, name: str = "total_amount") -> DataFrame:
    """Add the line total of every sale as column ``name``."""
    return sales.withColumn(name, line_total())
