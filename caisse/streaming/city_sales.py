"""Live city figures without re-imported sales, refreshed city by city.

A sales document that equals an earlier one in every field but its id is the
same sale again. Spark's checkpointed state remembers every sale seen, however
long ago; a deployment with many sales keeps it on disk with the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``).

A refresh appends the new totals of the cities that its sales touch, marked
with the number of the refresh. Readers take each city's newest totals, so they
see a refresh as a whole or not at all. A refresh that is repeated after a
failure starts from the totals before it and writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.functions.numbers import round_half_even
from caisse.operators.amounts import line_total
from caisse.schemas import SALE_DOCS
from caisse.session import new_work_dir
from caisse.sources.store import VersionedFolder
from caisse.sources.tables import customer_docs, read_table_stream
from caisse.streaming.reports import StreamingReports, Trigger

TOTALS = "city string, transactions bigint, revenue double, documents bigint, refresh bigint"
# appended refreshes after which the totals are written together again
LOOSE_REFRESHES = 20


def marked_sales(sales: DataFrame) -> DataFrame:
    """Every document (customer_id, documents = 1) and, once for each sale, its
    amount (customer_id, amount, sales = 1)."""
    price = F.when(F.isnan("price"), F.lit(float("nan"))).otherwise(F.col("price") + F.lit(0.0))
    once = sales.withColumn("price", price).dropDuplicates([f.name for f in SALE_DOCS if f.name != "_id"])
    return once.select("customer_id", line_total().alias("amount"), F.lit(1).alias("sales"), F.lit(0).alias("documents")) \
        .unionByName(sales.select("customer_id", F.lit(None).cast("double").alias("amount"), F.lit(0).alias("sales"), F.lit(1).alias("documents")))


def added_by_city(marked: DataFrame, customers: DataFrame) -> DataFrame:
    """What new documents add to each city: folded per customer id before they
    meet the customers, where null ids match each other."""
    folded = marked.groupBy("customer_id").agg(F.sum("sales").alias("sales"), F.sum("amount").alias("amount"), F.sum("documents").alias("documents"))
    held = customers.groupBy("id", "city").agg(F.count(F.lit(1)).alias("times"))
    met = held.join(folded, held["id"].eqNullSafe(folded["customer_id"]))
    return met.groupBy("city").agg(*[F.sum(F.col(c) * F.col("times")).alias(name) for c, name in
                                     (("sales", "transactions"), ("amount", "revenue"), ("documents", "documents"))])


def newest_totals(spark: SparkSession, folder: VersionedFolder, before: int | None = None) -> DataFrame:
    """Each city's totals after its last refresh, or after the last one ``before`` the given."""
    rows = folder.read()
    if rows is None:
        return spark.createDataFrame([], TOTALS)
    if before is not None:
        rows = rows.where(F.col("refresh") < before)
    newest = F.max_by(F.struct("transactions", "revenue", "documents", "refresh"), "refresh").alias("newest")
    return rows.groupBy("city").agg(newest).select("city", "newest.*")


def merge_into(folder: VersionedFolder, customers: DataFrame):
    """A sink that adds each refresh to the totals of the cities it touches."""
    def refresh(marked: DataFrame, number: int) -> None:
        spark = marked.sparkSession
        known = newest_totals(spark, folder, number)
        if len(folder.current_paths()) > LOOSE_REFRESHES:
            folder.replace(known)
            known = folder.read()
        added = added_by_city(marked, customers)
        old = known.select(*[F.col(c).alias(f"old_{c}") for c in ("city", "transactions", "revenue", "documents")])

        def total(column: str):
            new, before = F.col(column), F.col(f"old_{column}")
            return F.coalesce(new + before, new, before).alias(column)

        folder.append(added.join(old, added["city"].eqNullSafe(old["old_city"]), "left").select(
            "city", total("transactions"), total("revenue"), total("documents"), F.lit(number).cast("long").alias("refresh")))
    return refresh


def run_city_sales(sales: DataFrame, customers: DataFrame, where: StreamingReports, trigger: Trigger = Trigger()):
    """Start the refreshes over a stream of sales documents; returns the query."""
    folder = where.folder(customers.sparkSession, "city_sales")
    writer = marked_sales(sales).writeStream.option("checkpointLocation", where.checkpoint("city_sales")).foreachBatch(merge_into(folder, customers))
    return trigger.apply(writer).start()


def served_city_sales(spark: SparkSession, where: StreamingReports) -> DataFrame:
    """The figures as served: revenue rounded at the very end, and the
    transactions that repeated documents would have added."""
    return newest_totals(spark, where.folder(spark, "city_sales")).select(
        "city", F.col("transactions").alias("total_transactions"), round_half_even(F.coalesce("revenue", F.lit(0.0))).alias("city_revenue"),
        (F.col("documents") - F.col("transactions")).alias("copies"))


def streaming_city_sales_once(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """City figures after all sales documents have arrived, each sale counted once."""
    where = StreamingReports(out_root or new_work_dir(spark, "stream-city-sales"))
    query = run_city_sales(read_table_stream(spark, tables_dir, "sale_docs", SALE_DOCS), customer_docs(spark, tables_dir), where)
    query.awaitTermination()
    return served_city_sales(spark, where)


STREAMING_CITY_SALES_ONCE_SQL = """
WITH s AS (SELECT customer_id, any_value(quantity) * any_value(price) AS amount, count(*) AS documents
           FROM sale_docs GROUP BY id, product, quantity, price, date, customer_id)
SELECT c.city, CAST(count(*) AS BIGINT) AS total_transactions,
       round_even(coalesce(sum(s.amount), 0), 2) AS city_revenue,
       CAST(sum(s.documents) - count(*) AS BIGINT) AS copies
FROM s JOIN customer_docs c ON s.customer_id IS NOT DISTINCT FROM c.id GROUP BY c.city
"""
