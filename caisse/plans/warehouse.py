"""Tables for analysts: sales, customer records over time, and products.

Each sale stands once, tied to one product, one day and the customer's record
as it was when the sale came in. Document ids begin with their time of arrival,
so comparing ids as text compares arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.operators.amounts import line_total
from caisse.operators.joins import salted_join
from caisse.plans.documents import deduplicate_reimports
from caisse.plans.normalized import KEY_SQL, shown_names
from caisse.plans.periods import MONTHLY_REVENUE_SQL, purchase_day
from caisse.session import new_work_dir
from caisse.sources.store import ReportArea
from caisse.sources.tables import customer_docs, sale_docs

# ids that share this many leading digits arrived within 18 hours: a customer
# with very many sales or records is handled in pieces of that length
PERIOD_DIGITS = 4


def _period(doc_id: str = "_id") -> Column:
    return F.substring(doc_id, 1, PERIOD_DIGITS).alias("period")


def record_at_sale(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales with customer_doc_id: of the customer documents with the sale's
    customer_id, the last that arrived before the sale, else the first of all;
    null without any, or without a customer_id.

    First each customer's records are folded by period, which tells what holds
    when a period begins. Then sales and records of a period are read in order.
    No customer's sales meet all of their records, and none need one task.
    """
    records = customers.where(F.col("id").isNotNull() & F.col("_id").isNotNull()).select(F.col("id").alias("customer_id"), _period(), "_id")
    bought = sales.where(F.col("customer_id").isNotNull())
    periods = (records.groupBy("customer_id", "period").agg(F.min("_id").alias("first"), F.max("_id").alias("last"))
               .unionByName(bought.select("customer_id", _period()).distinct(), allowMissingColumns=True)
               .groupBy("customer_id", "period").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    one = Window.partitionBy("customer_id")
    before = F.max("last").over(one.orderBy("period").rowsBetween(Window.unboundedPreceding, -1))
    opening = periods.select("customer_id", "period", F.coalesce(before, F.min("first").over(one)).alias("record"), F.lit(0).alias("turn"))
    # of equal ids the sale comes first, since its record must be an earlier one
    events = (bought.select("customer_id", _period(), F.col("_id").alias("at"), F.lit(1).alias("turn"), F.struct(*sales.columns).alias("sale"))
              .unionByName(records.select("customer_id", "period", F.col("_id").alias("at"), F.col("_id").alias("record"), F.lit(2).alias("turn")), allowMissingColumns=True)
              .unionByName(opening, allowMissingColumns=True))
    in_order = Window.partitionBy("customer_id", "period").orderBy(F.asc_nulls_first("at"), "turn").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("customer_doc_id", F.last("record", ignorenulls=True).over(in_order)).where("sale is not null")
    return found.select("sale.*", "customer_doc_id").unionByName(
        sales.where(F.col("customer_id").isNull()), allowMissingColumns=True)


def record_spans(customers: DataFrame) -> DataFrame:
    """All customer documents with the span of arrivals that each holds for: after
    the id ``holds_after`` (null: from the start) up to ``holds_until`` (null: still).
    Documents without an id hold for no sale, and both are null."""
    dated = customers.withColumn("period", _period())
    folded = dated.where("id is not null").groupBy("id", "period").agg(F.min("_id").alias("first"))
    in_time = Window.partitionBy("id").orderBy("period")
    later = folded.select(F.col("id").alias("key"), F.col("period").alias("key_period"), "first",
                          F.lead("first").over(in_time).alias("next_first"), (F.row_number().over(in_time) == 1).alias("opens"))
    following = F.lead("_id").over(Window.partitionBy("id", "period").orderBy("_id"))
    spans = dated.withColumn("following", following).join(later, (F.col("id") == F.col("key")) & F.col("period").eqNullSafe(F.col("key_period")), "left")
    return spans.select(*customers.columns,
                        F.when(F.col("key").isNotNull() & ~(F.col("opens") & (F.col("_id") == F.col("first"))), F.col("_id")).alias("holds_after"),
                        F.when(F.col("key").isNotNull(), F.coalesce("following", "next_first")).alias("holds_until"))


def build_warehouse(sales: DataFrame, customers: DataFrame, root: str) -> DataFrame:
    """Write the tables sales, customers and products under ``root`` in one set
    and return the sales: _id, product, sale_day, customer_doc_id, amount.

    Re-imported sales count once. Spellings of a product that differ in case,
    white space or Unicode form are one product, named by the most frequent.
    If a sale names a customer record or product that the other tables lack,
    the run fails and the earlier tables stay.
    """
    spark = sales.sparkSession
    with ReportArea(spark, root, "warehouse").new_set() as target:
        def written(name: str, frame: DataFrame) -> DataFrame:
            frame.write.parquet(f"{target}/{name}")
            return spark.read.schema(frame.schema).parquet(f"{target}/{name}")

        once = written("sales_once", deduplicate_reimports(sales))
        products = written("products", shown_names(once, "product").select(F.col("shown").alias("product"), "spelling"))
        records = written("customers", record_spans(customers))
        dated = record_at_sale(once.select("_id", F.col("product").alias("written_as"), "customer_id", purchase_day("date").alias("sale_day"),
                                           line_total().alias("amount")), customers)
        facts = written("sales", salted_join(dated, products, "written_as", "spelling", "left")
                        .select("_id", "product", "sale_day", "customer_doc_id", "amount"))
        for column, table, key in (("product", products, "product"), ("customer_doc_id", records, "_id")):
            named = facts.where(F.col(column).isNotNull()).select(F.col(column).alias("named")).distinct()
            if not named.join(table.select(F.col(key).alias("held")), F.col("named") == F.col("held"), "left_anti").isEmpty():
                raise RuntimeError(f"sales name a {column} that its table lacks")
        if facts.count() != once.count():
            raise RuntimeError("the sales table does not hold each sale once")
    return facts


def sales_warehouse(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The analysts' sales table over every sale and customer document."""
    root = out_root or new_work_dir(spark, "warehouse")
    return build_warehouse(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir), root)


SALES_WAREHOUSE_SQL = MONTHLY_REVENUE_SQL.split("SELECT strftime")[0] + f"""
, o AS (SELECT min(_id) AS _id, product, customer_id, sd, CAST(quantity AS DOUBLE) * price AS amount
        FROM p GROUP BY id, product, quantity, price, date, customer_id, sd),
n AS (SELECT product AS spelling, {KEY_SQL.format(c='product')} AS k, count(*) AS docs FROM o WHERE product IS NOT NULL GROUP BY 1, 2),
w AS (SELECT spelling, first_value(spelling) OVER (PARTITION BY k ORDER BY docs DESC, spelling) AS shown FROM n),
r AS (SELECT o._id, coalesce(max(c._id) FILTER (WHERE c._id < o._id), min(c._id)) AS customer_doc_id
      FROM o JOIN customer_docs c ON c.id = o.customer_id GROUP BY o._id)
SELECT o._id, shown AS product, sd AS sale_day, customer_doc_id, amount
FROM o LEFT JOIN w ON product = spelling LEFT JOIN r ON r._id = o._id
"""
