"""Structured Streaming versions of the live reports.

Sales documents arrive as an append-only stream of files. Running totals
live in Spark's checkpointed state store (one row per product or customer), so
micro-batch boundaries never change the result and a restarted query
resumes from its checkpoint without counting a document twice. Every
refresh replaces the served results with a new committed version of the
served folder; rounding is applied to the final totals when serving, never
per micro-batch.

In production the queries run with ``trigger(processingTime="30 seconds")``;
the ``run_*`` helpers take any trigger, and the table-level functions use
``availableNow`` to drain the input and stop.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.functions.numbers import round_half_even
from caisse.operators.aggregates import spend_by_customer_id, totals_by_city
from caisse.operators.amounts import line_total
from caisse.plans.collection_reports import (
    CITY_REVENUE_LIVE_SQL,
    PRODUCT_REVENUE_LIVE_SQL,
    SALES_SUMMARY_SQL,
)
from caisse.operators.ranking import top_revenue_key
from caisse.schemas import SALE_DOCS
from caisse.session import new_work_dir
from caisse.sources.store import VersionedFolder
from caisse.sources.tables import customer_docs, read_table_stream

REFRESH_EVERY = "30 seconds"
# served versions of one run that are kept, for readers still at an older one
KEPT_VERSIONS = 10


@dataclass
class Trigger:
    """How a streaming query is driven: ``available_now`` drains what is
    there and stops; otherwise it refreshes every ``interval``."""
    available_now: bool = True
    interval: str = REFRESH_EVERY

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def sales_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales documents read as a stream from a file or folder of Parquet."""
    reader = spark.readStream.schema(SALE_DOCS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# ------------------------------------------------------- running aggregates

def running_product_totals(sales: DataFrame) -> DataFrame:
    """Unrounded running totals per product (null product one group)."""
    return (sales.withColumn("_amount", line_total())
            .groupBy("product")
            .agg(F.count(F.lit(1)).alias("total_sales"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum("price").alias("price_sum"),
                 F.count("price").alias("price_count"),
                 F.sum("_amount").alias("total_revenue")))


def running_customer_totals(sales: DataFrame) -> DataFrame:
    """Unrounded running totals per customer id: a customer with a large share
    of the sales is folded to one row a task before the shuffle."""
    return spend_by_customer_id(sales)


# ------------------------------------------------------------ served shapes

def served_products(totals: DataFrame) -> DataFrame:
    """Final product rows as the live report: empty sums 0, mean and revenue
    rounded to two places."""
    avg = F.when(F.col("price_count") > 0, F.col("price_sum") / F.col("price_count"))
    return totals.select(
        "product", F.col("total_sales").cast("bigint"),
        F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
        round_half_even(avg).alias("avg_price"),
        round_half_even(F.coalesce("total_revenue", F.lit(0.0))).alias("total_revenue"))


def served_cities(totals: DataFrame) -> DataFrame:
    return totals.select("city", F.col("total_transactions").cast("bigint"),
                         round_half_even(F.coalesce("city_revenue", F.lit(0.0))).alias("city_revenue"))


def summary_from_totals(totals: DataFrame, total_customers: int) -> DataFrame:
    """The headline row from running per-product totals, in one aggregate."""
    per_product = totals.select("product", "total_sales",
                                F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"))
    s = per_product.agg(F.sum("total_sales").alias("n"), F.sum("total_revenue").alias("rev"),
                        F.min_by("product", top_revenue_key()).alias("top"),
                        F.count(F.lit(1)).alias("groups"))
    return s.select(F.coalesce("n", F.lit(0)).cast("bigint").alias("total_sales"),
                    F.lit(total_customers).cast("bigint").alias("total_customers"),
                    round_half_even(F.coalesce("rev", F.lit(0.0))).alias("total_revenue"),
                    F.struct(F.when(F.col("groups") == 0, F.lit("N/A")).otherwise(F.col("top"))
                             .alias("name")).alias("top_product"))


# ------------------------------------------------------------------ runners

def _publish(folder: VersionedFolder, shape: Callable[[DataFrame], DataFrame] = lambda totals: totals):
    """foreachBatch sink: the complete current totals, in their served
    ``shape``, replace the served contents as one committed version. Of the
    versions that this run has made, the last few stay for readers."""
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        made.append(folder.replace(shape(batch)))
        while len(made) > KEPT_VERSIONS:
            folder.remove_version(made.pop(0))
    return write


def run_product_totals(sales: DataFrame, served: VersionedFolder, checkpoint: str,
                       trigger: Trigger = Trigger()):
    """Start the per-product running aggregation; returns the query."""
    writer = (running_product_totals(sales).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publish(served)))
    return trigger.apply(writer).start()


def run_city_totals(sales: DataFrame, customers: DataFrame, served: VersionedFolder,
                    checkpoint: str, trigger: Trigger = Trigger()):
    """Start the running aggregation per customer, served per city; returns
    the query. A null customer_id pairs with customers whose id is null."""
    def by_city(totals: DataFrame) -> DataFrame:
        return totals_by_city(totals, customers, null_safe=True).drop("unique_customers")

    writer = (running_customer_totals(sales).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publish(served, by_city)))
    return trigger.apply(writer).start()


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_or_empty(spark: SparkSession, folder: VersionedFolder, schema: str) -> DataFrame:
    df = folder.read()
    return df if df is not None else spark.createDataFrame([], schema)


PRODUCT_TOTALS_SCHEMA = ("product string, total_sales bigint, total_quantity bigint, "
                         "price_sum double, price_count bigint, total_revenue double")
CITY_TOTALS_SCHEMA = "city string, total_transactions bigint, city_revenue double"


@dataclass
class StreamingReports:
    """Locations of a streaming reports deployment under one root."""
    root: str

    def folder(self, spark: SparkSession, name: str) -> VersionedFolder:
        return VersionedFolder(spark, f"{self.root}/served/{name}")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def refresh_products(spark: SparkSession, sales: DataFrame, where: StreamingReports,
                     trigger: Trigger = Trigger()) -> DataFrame:
    folder = where.folder(spark, "product_totals")
    query = run_product_totals(sales, folder, where.checkpoint("product_totals"), trigger)
    if trigger.available_now:
        _drain(query)
    return _read_or_empty(spark, folder, PRODUCT_TOTALS_SCHEMA)


def refresh_cities(spark: SparkSession, sales: DataFrame, customers: DataFrame,
                   where: StreamingReports, trigger: Trigger = Trigger()) -> DataFrame:
    folder = where.folder(spark, "city_totals")
    query = run_city_totals(sales, customers, folder, where.checkpoint("city_totals"), trigger)
    if trigger.available_now:
        _drain(query)
    return _read_or_empty(spark, folder, CITY_TOTALS_SCHEMA)


# ------------------------------------------------- table-level entry points

def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "sale_docs", SALE_DOCS)


def streaming_product_revenue(spark: SparkSession, tables_dir: str,
                              out_root: str | None = None) -> DataFrame:
    """Running per-product revenue over the sales stream (drained)."""
    where = StreamingReports(out_root or new_work_dir(spark, "stream-products"))
    totals = refresh_products(spark, _sales(spark, tables_dir), where)
    return served_products(totals)


def streaming_city_revenue(spark: SparkSession, tables_dir: str,
                           out_root: str | None = None) -> DataFrame:
    """Running per-city revenue over the sales stream, looked up against
    the static customers table."""
    where = StreamingReports(out_root or new_work_dir(spark, "stream-cities"))
    totals = refresh_cities(spark, _sales(spark, tables_dir),
                            customer_docs(spark, tables_dir), where)
    return served_cities(totals)


def streaming_sales_summary(spark: SparkSession, tables_dir: str,
                            out_root: str | None = None) -> DataFrame:
    """Headline figures from the running per-product totals."""
    where = StreamingReports(out_root or new_work_dir(spark, "stream-summary"))
    totals = refresh_products(spark, _sales(spark, tables_dir), where)
    customers = customer_docs(spark, tables_dir).count()
    return summary_from_totals(totals, customers)


def stack_live(products: DataFrame, cities: DataFrame, summary: DataFrame) -> DataFrame:
    """report, name, row_count, revenue for the product, city and summary results."""
    return (products.select(F.lit("product").alias("report"), F.col("product").alias("name"),
                            F.col("total_sales").alias("row_count"),
                            F.col("total_revenue").alias("revenue"))
            .unionByName(cities.select(F.lit("city").alias("report"), F.col("city").alias("name"),
                                       F.col("total_transactions").alias("row_count"),
                                       F.col("city_revenue").alias("revenue")))
            .unionByName(summary.select(F.lit("summary").alias("report"),
                                        F.col("top_product.name").alias("name"),
                                        F.col("total_sales").alias("row_count"),
                                        F.col("total_revenue").alias("revenue"))))


def streaming_report_refresh(spark: SparkSession, tables_dir: str,
                             out_root: str | None = None) -> DataFrame:
    """Keep the live product, city and summary results current over the
    sales stream; drained here, every 30 seconds in a deployment."""
    where = StreamingReports(out_root or new_work_dir(spark, "stream-refresh"))
    sales = _sales(spark, tables_dir)
    customers = customer_docs(spark, tables_dir)
    products = refresh_products(spark, sales, where)
    cities = refresh_cities(spark, sales, customers, where)
    summary = summary_from_totals(products, customers.count())
    return stack_live(served_products(products), served_cities(cities), summary)


def start_report_refresh(spark: SparkSession, tables_dir: str, out_root: str,
                         interval: str = REFRESH_EVERY) -> list:
    """Deployment form: start the product and city refresh queries on a
    fixed interval and return them (they run until stopped). Served results
    are under ``<out_root>/served``; a restart with the same ``out_root``
    resumes from the checkpoints."""
    where = StreamingReports(out_root)
    trigger = Trigger(available_now=False, interval=interval)
    sales = _sales(spark, tables_dir)
    return [run_product_totals(sales, where.folder(spark, "product_totals"),
                               where.checkpoint("product_totals"), trigger),
            run_city_totals(sales, customer_docs(spark, tables_dir), where.folder(spark, "city_totals"),
                            where.checkpoint("city_totals"), trigger)]


def served_report(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """The current served results of a running deployment, stacked."""
    where = StreamingReports(out_root)
    products = _read_or_empty(spark, where.folder(spark, "product_totals"), PRODUCT_TOTALS_SCHEMA)
    cities = _read_or_empty(spark, where.folder(spark, "city_totals"), CITY_TOTALS_SCHEMA)
    summary = summary_from_totals(products, customer_docs(spark, tables_dir).count())
    return stack_live(served_products(products), served_cities(cities), summary)


# The final result of the refresh in SQL over the whole tables (DuckDB
# dialect): the live product and city reports and the headline row stacked.
def _refresh_sql() -> str:
    return f"""
SELECT 'product' AS report, product AS name, total_sales AS row_count, total_revenue AS revenue
FROM ({PRODUCT_REVENUE_LIVE_SQL})
UNION ALL
SELECT 'city', city, total_transactions, city_revenue FROM ({CITY_REVENUE_LIVE_SQL})
UNION ALL
SELECT 'summary', top_product.name, total_sales, total_revenue FROM ({SALES_SUMMARY_SQL})
"""


STREAMING_REPORT_REFRESH_SQL = _refresh_sql()
