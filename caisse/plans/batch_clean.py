"""The validated batch job over landed CSV lines (the ``clean`` profile).

Steps: type the landed sales and customer lines by position, keep the valid
rows, count them, build the product, city and top-10 customer reports and
store them as plain comma-separated files. Every step is also available on
its own, as a function of ``(spark, tables_dir)``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.operators import aggregates as agg
from caisse.operators.quality import (
    customer_reject_reason,
    sale_reject_reason,
    valid_customers as keep_valid_customers,
    valid_sales as keep_valid_sales,
)
from caisse.operators.ranking import revenue_order, top_k
from caisse.schemas import CITY_REPORT, CUSTOMER_REPORT, PRODUCT_REPORT
from caisse.session import new_work_dir
from caisse.sources import landed
from caisse.sources.layout import validated_job_folder, validated_name
from caisse.sources.sinks import read_plain_csv, save_plain_csv
from caisse.sources.store import ReportArea, collection
from caisse.sources.tables import read_table

log = logging.getLogger(__name__)

TOP_CUSTOMERS = 10


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_csv")


# ------------------------------------------------------------ typing and rules

def typed_csv_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sales lines typed by position."""
    return landed.landed_sales(_landed(spark, tables_dir))


TYPED_CSV_SALES_SQL = landed.TYPED_CSV_SALES_SQL


def typed_csv_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed customer lines typed by position."""
    return landed.landed_customers(_landed(spark, tables_dir))


TYPED_CSV_CUSTOMERS_SQL = landed.TYPED_CSV_CUSTOMERS_SQL


def valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed landed sales passing the batch validation rule."""
    return keep_valid_sales(landed.landed_sales(_landed(spark, tables_dir)))


VALID_SALES_SQL = f"""
SELECT * FROM ({landed.TYPED_CSV_SALES_SQL})
WHERE price > 0 AND NOT isnan(price) AND quantity > 0 AND product IS NOT NULL AND customer_id IS NOT NULL
"""


def valid_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed landed customers passing the batch validation rule."""
    return keep_valid_customers(landed.landed_customers(_landed(spark, tables_dir)))


VALID_CUSTOMERS_SQL = f"""
SELECT * FROM ({landed.TYPED_CSV_CUSTOMERS_SQL})
WHERE age > 0 AND age < 120 AND city IS NOT NULL AND id IS NOT NULL
"""


def valid_counts_of(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: valid sales with an id, and valid customers."""
    s = keep_valid_sales(sales).agg(F.count("id").alias("valid_sales"),
                                    F.lit(None).cast("bigint").alias("valid_customers"))
    c = keep_valid_customers(customers).agg(F.lit(None).cast("bigint").alias("valid_sales"),
                                            F.count(F.lit(1)).alias("valid_customers"))
    return s.unionByName(c).agg(F.max("valid_sales").alias("valid_sales"),
                                F.max("valid_customers").alias("valid_customers"))


def valid_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed sales (with an id) and valid landed customers."""
    rows = _landed(spark, tables_dir)
    return valid_counts_of(landed.landed_sales(rows), landed.landed_customers(rows))


VALID_ROW_COUNTS_SQL = f"""
SELECT (SELECT CAST(count(id) AS BIGINT) FROM ({VALID_SALES_SQL})) AS valid_sales,
       (SELECT CAST(count(*) AS BIGINT) FROM ({VALID_CUSTOMERS_SQL})) AS valid_customers
"""


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Landed lines failing their rule set, with the first failed check.

    Output: file_name, line, reason. Valid rows plus these are all lines.
    """
    sales = landed.landed_sales(lines, keep_line=True).withColumn("reason", sale_reject_reason())
    customers = (landed.landed_customers(lines, keep_line=True)
                 .withColumn("reason", customer_reject_reason()))
    cols = ["file_name", "line", "reason"]
    return (sales.where(F.col("reason").isNotNull()).select(*cols)
            .unionByName(customers.where(F.col("reason").isNotNull()).select(*cols)))


def landed_rejects(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Quarantine the landed lines that fail validation; returns the stored
    quarantine table."""
    root = out_root or new_work_dir(spark, "landed-rejects")
    quarantine = collection(spark, root, "landed_quarantine")
    quarantine.replace(rejected_lines(_landed(spark, tables_dir)))
    return quarantine.read()


# ------------------------------------------------------------------- reports

def valid_inputs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid sales and customers among landed lines."""
    return (keep_valid_sales(landed.landed_sales(lines)),
            keep_valid_customers(landed.landed_customers(lines)))


def _clean_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return valid_inputs(_landed(spark, tables_dir))


def product_revenue_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product over valid landed sales; rows without an id are summed
    but not counted."""
    sales, _ = _clean_inputs(spark, tables_dir)
    return agg.product_report(sales, agg.CLEAN)


PRODUCT_REVENUE_CLEAN_SQL = f"""
SELECT product, CAST(count(id) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       avg(price) AS avg_price, sum(CAST(quantity AS DOUBLE) * price) AS total_revenue
FROM ({VALID_SALES_SQL}) GROUP BY product
"""


def city_revenue_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city over valid landed sales joined to valid landed customers."""
    sales, customers = _clean_inputs(spark, tables_dir)
    return agg.city_report(sales, customers, agg.CLEAN)


CITY_REVENUE_CLEAN_SQL = f"""
SELECT c.city, CAST(count(s.id) AS BIGINT) AS total_transactions,
       sum(CAST(s.quantity AS DOUBLE) * s.price) AS city_revenue
FROM ({VALID_SALES_SQL}) s JOIN ({VALID_CUSTOMERS_SQL}) c ON s.customer_id = c.id
GROUP BY c.city
"""


def top_customers_of(sales: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    report = agg.customer_report(sales, agg.CLEAN)
    return top_k(report, revenue_order("customer_total", "customer_id"), k)


def top_customers_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customer ids with the highest spend over valid landed sales."""
    sales, _ = _clean_inputs(spark, tables_dir)
    return top_customers_of(sales).select("customer_id", "purchase_count", "customer_total",
                                          "rank")


TOP_CUSTOMERS_VALID_SQL = f"""
SELECT customer_id, CAST(count(id) AS BIGINT) AS purchase_count,
       sum(CAST(quantity AS DOUBLE) * price) AS customer_total,
       CAST(row_number() OVER (ORDER BY sum(CAST(quantity AS DOUBLE) * price) DESC NULLS LAST,
                               customer_id) AS INTEGER) AS rank
FROM ({VALID_SALES_SQL}) GROUP BY customer_id
ORDER BY rank LIMIT 10
"""


# ---------------------------------------------------------------- batch job

CLEAN_OUTPUTS = {"product-analysis": PRODUCT_REPORT, "city-analysis": CITY_REPORT,
                 "customer-analysis": CUSTOMER_REPORT}


def stack_clean_reports(product: DataFrame, city: DataFrame, top: DataFrame) -> DataFrame:
    """The three batch reports in one table: report, name, row_count,
    quantity, avg_price, revenue."""
    null_long, null_double = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    return (product.select(F.lit("product-analysis").alias("report"), F.col("product").alias("name"),
                           F.col("total_sales").alias("row_count"),
                           F.col("total_quantity").alias("quantity"), "avg_price",
                           F.col("total_revenue").alias("revenue"))
            .unionByName(city.select(F.lit(validated_name("city-analysis")).alias("report"),
                                     F.col("city").alias("name"),
                                     F.col("total_transactions").alias("row_count"),
                                     null_long.alias("quantity"), null_double.alias("avg_price"),
                                     F.col("city_revenue").alias("revenue")))
            .unionByName(top.select(F.lit(validated_name("customer-analysis")).alias("report"),
                                    F.col("customer_id").alias("name"),
                                    F.col("purchase_count").alias("row_count"),
                                    null_long.alias("quantity"), null_double.alias("avg_price"),
                                    F.col("customer_total").alias("revenue"))))


def run_clean_batch(lines: DataFrame, out_root: str) -> DataFrame:
    """Run the validated batch job on landed lines and publish its reports.

    The lines are parsed once: the valid rows are stored, and the counts and
    all reports read them there. The three reports are published together as
    plain comma-separated text in the validated job's folders of the output
    layout (``pig-output/{product-analysis,city-revenue,top-customers}``),
    sorted by revenue, in place of earlier ones. Returns the published reports
    read back and stacked.
    """
    spark = lines.sparkSession
    work = new_work_dir(spark, "valid-rows")
    keep_valid_sales(landed.landed_sales(lines)).write.parquet(f"{work}/sales")
    keep_valid_customers(landed.landed_customers(lines)).write.parquet(f"{work}/customers")
    sales, customers = spark.read.parquet(f"{work}/sales"), spark.read.parquet(f"{work}/customers")
    log.info("valid sales with an id: %s; valid customers: %s",
             sales.where(F.col("id").isNotNull()).count(), customers.count())
    reports = {
        "product-analysis": agg.product_report(sales, agg.CLEAN)
        .orderBy(*revenue_order("total_revenue", "product")),
        "city-analysis": agg.city_report(sales, customers, agg.CLEAN)
        .orderBy(*revenue_order("city_revenue", "city")),
        "customer-analysis": top_customers_of(sales).orderBy("rank")
        .select("customer_id", "purchase_count", "customer_total"),
    }
    with ReportArea(spark, out_root).new_set() as target:
        for name, report in reports.items():
            save_plain_csv(report, f"{target}/{validated_job_folder(name)}")
    return stack_clean_reports(*[
        read_plain_csv(spark, f"{target}/{validated_job_folder(name)}", CLEAN_OUTPUTS[name]) for name in reports])


def clean_batch_reports(spark: SparkSession, tables_dir: str,
                        out_root: str | None = None) -> DataFrame:
    """The validated batch job over the landed CSV table."""
    root = out_root or new_work_dir(spark, "clean-batch")
    return run_clean_batch(_landed(spark, tables_dir), root)




LANDED_REJECTS_SQL = f"""
SELECT file_name, line, reason FROM (
  SELECT file_name, line,
         CASE WHEN NOT coalesce(price > 0 AND NOT isnan(price), false) THEN 'price'
              WHEN NOT coalesce(quantity > 0, false) THEN 'quantity'
              WHEN product IS NULL THEN 'product'
              WHEN customer_id IS NULL THEN 'customer_id' END AS reason
  FROM ({landed.typed_sales_sql(keep_line=True)})
  UNION ALL
  SELECT file_name, line,
         CASE WHEN NOT coalesce(age > 0 AND age < 120, false) THEN 'age'
              WHEN city IS NULL THEN 'city'
              WHEN id IS NULL THEN 'id' END
  FROM ({landed.typed_customers_sql(keep_line=True)})
) WHERE reason IS NOT NULL
"""

CLEAN_BATCH_REPORTS_SQL = f"""
SELECT 'product-analysis' AS report, product AS name, total_sales AS row_count,
       total_quantity AS quantity, avg_price, total_revenue AS revenue
FROM ({PRODUCT_REVENUE_CLEAN_SQL})
UNION ALL
SELECT 'city-revenue', city, total_transactions, NULL, NULL, city_revenue FROM ({CITY_REVENUE_CLEAN_SQL})
UNION ALL
SELECT 'top-customers', customer_id, purchase_count, NULL, NULL, customer_total
FROM ({TOP_CUSTOMERS_VALID_SQL})
"""
