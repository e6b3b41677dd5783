"""Document-level views and checks over the sales and customers collections:
joins, lookups, orphans, duplicates, data quality, counts and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.operators import aggregates as agg
from caisse.operators.joins import lookup_customer_doc_ids, orphans, sales_customer_pairs
from caisse.operators.quality import sales_quality
from caisse.session import new_work_dir
from caisse.sources.store import collection
from caisse.sources.tables import RAW_TABLES, customer_docs, read_table, sale_docs


# ---------------------------------------------------------------------- joins

def sales_customer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join of sales to customers on customer_id = id; fan-out kept."""
    return sales_customer_pairs(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir))


SALES_CUSTOMER_JOIN_SQL = """
SELECT s._id AS sale_doc_id, c._id AS customer_doc_id, s.id AS sale_id, s.customer_id, c.city
FROM sale_docs s JOIN customer_docs c ON s.customer_id = c.id
"""


def lookup_unwind_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join in which a null customer_id also pairs with customers whose id is null."""
    pairs = sales_customer_pairs(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir),
                                 null_safe=True)
    return pairs.select("sale_doc_id", "customer_doc_id", "city")


LOOKUP_UNWIND_JOIN_SQL = """
SELECT s._id AS sale_doc_id, c._id AS customer_doc_id, c.city
FROM sale_docs s JOIN customer_docs c ON s.customer_id IS NOT DISTINCT FROM c.id
"""


def customer_lookup_nest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with the sorted _ids of the customers holding its customer_id."""
    return lookup_customer_doc_ids(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir))


CUSTOMER_LOOKUP_NEST_SQL = """
WITH ids AS (SELECT id, list_sort(list(_id)) AS doc_ids FROM customer_docs GROUP BY id)
SELECT s._id AS sale_doc_id, s.customer_id,
       coalesce(ids.doc_ids, CAST([] AS VARCHAR[])) AS customer_doc_ids,
       CAST(len(coalesce(ids.doc_ids, CAST([] AS VARCHAR[]))) AS INTEGER) AS matches
FROM sale_docs s LEFT JOIN ids ON s.customer_id IS NOT DISTINCT FROM ids.id
"""


def orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose customer_id is null or held by no customer document."""
    return orphans(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir)).select(
        "_id", "id", "customer_id")


ORPHAN_SALES_SQL = """
SELECT _id, id, customer_id FROM sale_docs s
WHERE NOT EXISTS (SELECT 1 FROM customer_docs c WHERE c.id = s.customer_id)
"""


# ----------------------------------------------------------------- duplicates

def duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids held by two or more documents, with how many differ."""
    return (customer_docs(spark, tables_dir).where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_distinct(F.struct("name", "email", "city", "age")).alias("distinct_docs"))
            .where(F.col("documents") >= 2))


DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS documents,
       CAST(count(DISTINCT struct_pack(name, email, city, age)) AS BIGINT) AS distinct_docs
FROM customer_docs WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""


def duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails shared by two or more customer documents, with the first _id."""
    return (customer_docs(spark, tables_dir).where(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("documents"), F.min("_id").alias("first_doc_id"))
            .where(F.col("documents") >= 2))


DUPLICATE_EMAILS_SQL = """
SELECT email, CAST(count(*) AS BIGINT) AS documents, min(_id) AS first_doc_id
FROM customer_docs WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
"""


def deduplicate_reimports(sales: DataFrame) -> DataFrame:
    """Fold documents equal in every field but _id (nulls equal, NaN equal)
    into one row: the smallest _id, its fields and the group's size."""
    fields = ["id", "product", "quantity", "price", "date", "customer_id"]
    return (sales.groupBy(*fields)
            .agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("copies"))
            .select("_id", *fields, "copies"))


def sale_reimport_dedup(spark: SparkSession, tables_dir: str,
                        out_root: str | None = None) -> DataFrame:
    """Collapse re-imported sales documents and store the result as a table."""
    root = out_root or new_work_dir(spark, "sale-dedup")
    target = collection(spark, root, "sales_deduplicated")
    target.replace(deduplicate_reimports(sale_docs(spark, tables_dir)))
    return target.read()


SALE_REIMPORT_DEDUP_SQL = """
SELECT min(_id) AS _id, id, product, quantity, price, date, customer_id,
       CAST(count(*) AS BIGINT) AS copies
FROM sale_docs GROUP BY id, product, quantity, price, date, customer_id
"""


# -------------------------------------------------------------------- quality

def sales_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents failing each batch validation rule, plus orphans and valid."""
    return sales_quality(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir))


SALES_QUALITY_REPORT_SQL = """
WITH f AS (
  SELECT s.*, NOT EXISTS (SELECT 1 FROM customer_docs c WHERE c.id = s.customer_id) AS no_match
  FROM sale_docs s)
SELECT * FROM (
  SELECT 'price_missing' AS rule, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS documents FROM f
  UNION ALL SELECT 'price_not_positive', count(*) FILTER (WHERE price IS NOT NULL AND (isnan(price) OR price <= 0)) FROM f
  UNION ALL SELECT 'quantity_missing', count(*) FILTER (WHERE quantity IS NULL) FROM f
  UNION ALL SELECT 'quantity_not_positive', count(*) FILTER (WHERE quantity <= 0) FROM f
  UNION ALL SELECT 'product_missing', count(*) FILTER (WHERE product IS NULL) FROM f
  UNION ALL SELECT 'customer_missing', count(*) FILTER (WHERE customer_id IS NULL) FROM f
  UNION ALL SELECT 'orphan', count(*) FILTER (WHERE customer_id IS NOT NULL AND no_match) FROM f
  UNION ALL SELECT 'valid', count(*) FILTER (WHERE price > 0 AND NOT isnan(price) AND quantity > 0
                                              AND product IS NOT NULL AND customer_id IS NOT NULL) FROM f)
"""


# ------------------------------------------------------- counts and previews

def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every raw table (Parquet footers answer count(*) cheaply)."""
    parts = [read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name in RAW_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {name}"
    for name in RAW_TABLES)


def input_preview(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """A few unchanged sales documents, as the jobs print after loading."""
    return sale_docs(spark, tables_dir).limit(n)


def load_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: documents, one sample _id and whether both have rows."""
    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(name).alias("collection"), F.count(F.lit(1)).alias("documents"),
                      F.min("_id").alias("sample_id"))
    both = one("sales", sale_docs(spark, tables_dir)).unionByName(
        one("customers", customer_docs(spark, tables_dir)))
    # Two rows: the window over them is as small as a window gets.
    flag = F.min(F.col("documents") > 0).over(Window.partitionBy(F.lit(1)))
    return both.withColumn("both_loaded", flag)


def report_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and Spark SQL types of the three collection reports,
    taken from the report plans themselves."""
    sales, customers = sale_docs(spark, tables_dir), customer_docs(spark, tables_dir)
    reports = [("product-analysis", agg.product_report(sales, agg.RAW)),
               ("city-analysis", agg.city_report(sales, customers, agg.RAW)),
               ("customer-analysis", agg.customer_report(sales, agg.RAW))]
    rows = [(name, field.name, pos, field.dataType.simpleString())
            for name, df in reports for pos, field in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, "report string, column_name string, position int, data_type string")


REPORT_SCHEMAS_SQL = """
SELECT * FROM (VALUES
  ('product-analysis', 'product', 1, 'string'), ('product-analysis', 'total_sales', 2, 'bigint'),
  ('product-analysis', 'total_quantity', 3, 'bigint'), ('product-analysis', 'avg_price', 4, 'double'),
  ('product-analysis', 'total_revenue', 5, 'double'),
  ('city-analysis', 'city', 1, 'string'), ('city-analysis', 'total_transactions', 2, 'bigint'),
  ('city-analysis', 'city_revenue', 3, 'double'), ('city-analysis', 'unique_customers', 4, 'bigint'),
  ('customer-analysis', 'customer_id', 1, 'string'), ('customer-analysis', 'purchase_count', 2, 'bigint'),
  ('customer-analysis', 'customer_total', 3, 'double')
) AS t(report, column_name, position, data_type)
"""

LOAD_VERIFICATION_SQL = """
WITH n AS (SELECT (SELECT count(*) FROM sale_docs) AS s, (SELECT count(*) FROM customer_docs) AS c)
SELECT 'sales' AS collection, CAST(s AS BIGINT) AS documents, (SELECT min(_id) FROM sale_docs) AS sample_id,
       s > 0 AND c > 0 AS both_loaded FROM n
UNION ALL
SELECT 'customers', CAST(c AS BIGINT), (SELECT min(_id) FROM customer_docs), s > 0 AND c > 0 FROM n
"""
