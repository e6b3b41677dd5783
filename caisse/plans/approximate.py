"""Reports whose purpose allows an estimate: buyers per city and heavy-hitter products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.operators import aggregates as agg
from caisse.operators.joins import join_to_customers
from caisse.operators.sketches import heavy_hitters
from caisse.plans.periods import sale_date
from caisse.session import new_work_dir
from caisse.sources.store import collection
from caisse.sources.tables import customer_docs, sale_docs


def approx_city_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city over the inner join: transactions and distinct buyers. The city
    report counts buyers exactly at the cost of a plain count, below that of a
    sketch, so its figures serve here too."""
    report = agg.city_report(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir), agg.RAW)
    return report.select("city", "total_transactions",
                         F.col("unique_customers").alias("approx_unique_customers"))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least 1% of sales documents, with estimated counts."""
    hitters = heavy_hitters(sale_docs(spark, tables_dir), "product", share=0.01)
    return hitters.select(F.col("value").alias("product"), "approx_count")


# sketches of 2**12 registers: within 5% in all but a few cases, and exact for small numbers
SKETCH_BITS = 12


def buyer_sketches(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """(city, month, buyers): a mergeable sketch of the customer ids with a
    joined sale in each city and sale month; sales without a readable date are left out."""
    bought = sales.select("customer_id", F.date_format(sale_date(F.col("date")), "yyyy-MM").alias("month")).where("month IS NOT NULL").distinct()
    return join_to_customers(bought, customers.select("id", "city").distinct(), "city") \
        .groupBy("city", "month").agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("buyers"))


def buyers_by_span(sketches: DataFrame) -> DataFrame:
    """Distinct buyers per city for every span between two of its months.

    Reads only the sketches. A month may have several, as when later sales were
    added. Each span extends the one that ends a month earlier.
    """
    ends = sketches.groupBy("city", F.col("month").alias("to_month")).agg(F.hll_union_agg("buyers").alias("buyers"))
    starts = sketches.select(F.col("city").alias("start_city"), F.col("month").alias("from_month")).distinct()
    spans = starts.join(ends, F.col("start_city").eqNullSafe(F.col("city")) & (F.col("from_month") <= F.col("to_month")))
    so_far = Window.partitionBy("city", "from_month").orderBy("to_month")
    return spans.select("city", "from_month", "to_month", F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far)).alias("buyers"))


def city_buyers_by_span(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Store the sketches of all sales and answer every span from them."""
    stored = collection(spark, out_root or new_work_dir(spark, "city-buyers"), "city_buyers")
    stored.append(buyer_sketches(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir)))
    return buyers_by_span(stored.read())
