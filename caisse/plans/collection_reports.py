"""Revenue reports over the sales and customers collections.

Each public function takes ``(spark, tables_dir)``, reads ``sale_docs`` and
``customer_docs`` from the folder and returns the report as a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
views named after the tables; the test suite runs them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.functions.numbers import round_half_even
from caisse.operators import aggregates as agg
from caisse.operators.amounts import line_total
from caisse.operators.joins import join_to_customers
from caisse.operators.ranking import (
    highest_revenue_product,
    rank_rows,
    top_revenue_key,
    revenue_order,
    top_k_per_group,
)
from caisse.sources.tables import customer_docs, sale_docs


# ---------------------------------------------------------------- line totals

def line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales document with its line total quantity x price."""
    return sale_docs(spark, tables_dir).select(
        "_id", "quantity", "price", line_total().alias("total_amount"))


LINE_TOTALS_SQL = """
SELECT _id, quantity, price, CAST(quantity AS DOUBLE) * price AS total_amount FROM sale_docs
"""


# ------------------------------------------------------------- product report

def product_revenue_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product over every sales document, nothing rounded or defaulted."""
    return agg.product_report(sale_docs(spark, tables_dir), agg.RAW)


PRODUCT_REVENUE_RAW_SQL = """
SELECT product, CAST(count(*) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(price) AS avg_price,
       sum(CAST(quantity AS DOUBLE) * price) AS total_revenue
FROM sale_docs GROUP BY product
"""


def product_revenue_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product as served on demand: empty sums 0, two-place rounding."""
    return agg.product_report(sale_docs(spark, tables_dir), agg.LIVE)


PRODUCT_REVENUE_LIVE_SQL = """
SELECT product, CAST(count(*) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       round_even(avg(price), 2) AS avg_price,
       round_even(coalesce(sum(CAST(quantity AS DOUBLE) * price), 0), 2) AS total_revenue
FROM sale_docs GROUP BY product
"""


def product_revenue_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw product report in stored order with an explicit rank:
    revenue descending (NaN first, null last), then product (null last)."""
    report = agg.product_report(sale_docs(spark, tables_dir), agg.RAW)
    ranked = rank_rows(report, revenue_order("total_revenue", "product"))
    return ranked.select("rank", "product", "total_sales", "total_quantity", "avg_price",
                         "total_revenue")


# ------------------------------------------------------------ customer report

def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer_id purchases and spend over every sales document."""
    return agg.customer_report(sale_docs(spark, tables_dir), agg.RAW)


CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchase_count,
       sum(CAST(quantity AS DOUBLE) * price) AS customer_total
FROM sale_docs GROUP BY customer_id
"""


def customer_spend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer spend with the distinct cities of the matching customer
    documents (sorted) and how many documents match; orphans keep []."""
    spend = agg.customer_report(sale_docs(spark, tables_dir), agg.RAW)
    cities = (customer_docs(spark, tables_dir).where(F.col("id").isNotNull())
              .groupBy(F.col("id").alias("cust_id"))
              .agg(F.array_sort(F.collect_set("city")).alias("cities"),
                   F.count(F.lit(1)).alias("matches")))
    joined = spend.join(cities, spend["customer_id"] == cities["cust_id"], "left")
    return joined.select(
        "customer_id", "purchase_count", "customer_total",
        F.coalesce("cities", F.array().cast("array<string>")).alias("cities"),
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))


# ------------------------------------------------------------------ headlines

def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all line totals, 0 when there are none."""
    return sale_docs(spark, tables_dir).agg(
        F.coalesce(F.sum(line_total()), F.lit(0.0)).alias("total_revenue"))


TOTAL_REVENUE_SQL = """
SELECT coalesce(sum(CAST(quantity AS DOUBLE) * price), 0.0) AS total_revenue FROM sale_docs
"""


def _top_product_row(sales: DataFrame) -> DataFrame:
    best = highest_revenue_product(agg.product_totals(sales))
    none = F.col("groups") == 0
    return best.select(
        F.when(none, F.lit("N/A")).otherwise(F.col("top.product")).alias("product"),
        F.when(none, F.lit(0.0)).otherwise(F.col("top.total_revenue")).alias("total_revenue"),
        F.when(none, F.lit(0).cast("bigint"))
        .otherwise(F.col("top.total_quantity")).alias("total_quantity"))


def top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product with the highest revenue ('N/A' with no sales)."""
    return _top_product_row(sale_docs(spark, tables_dir))


TOP_PRODUCT_SQL = """
WITH t AS (
  SELECT product, coalesce(sum(CAST(quantity AS DOUBLE) * price), 0.0) AS total_revenue,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
  FROM sale_docs GROUP BY product),
best AS (
  SELECT * FROM t
  ORDER BY isnan(total_revenue), total_revenue DESC, product ASC NULLS LAST LIMIT 1)
SELECT * FROM best
UNION ALL
SELECT 'N/A', 0.0, CAST(0 AS BIGINT) WHERE NOT EXISTS (SELECT 1 FROM sale_docs)
"""


def summary_of(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """One headline row from a sales and a customers DataFrame.

    Sales are folded per product once; the count, the revenue and the top
    product all come from those per-product rows. The customer count is a
    second one-row aggregate, merged by a union and an aggregate rather
    than a join.
    """
    totals = agg.product_totals(sales)
    best = F.min_by(F.col("product"), top_revenue_key())
    s = totals.agg(F.sum("documents").alias("total_sales"),
                   F.sum("total_revenue").alias("total_revenue"),
                   best.alias("top_name"), F.count(F.lit(1)).alias("groups"))
    sales_row = s.select(
        F.coalesce("total_sales", F.lit(0)).cast("bigint").alias("total_sales"),
        F.lit(None).cast("bigint").alias("total_customers"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        F.struct(F.when(F.col("groups") == 0, F.lit("N/A"))
                 .otherwise(F.col("top_name")).alias("name")).alias("top_product"))
    customer_row = customers.agg(
        F.lit(None).cast("bigint").alias("total_sales"),
        F.count(F.lit(1)).alias("total_customers"),
        F.lit(None).cast("double").alias("total_revenue"),
        F.lit(None).cast("struct<name:string>").alias("top_product"))
    merged = sales_row.unionByName(customer_row).agg(
        F.max("total_sales").alias("total_sales"),
        F.max("total_customers").alias("total_customers"),
        F.max("total_revenue").alias("total_revenue"),
        F.max("top_product").alias("top_product"))
    return merged.select("total_sales", "total_customers",
                         round_half_even("total_revenue").alias("total_revenue"),
                         "top_product")


def sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales documents, customer documents, rounded revenue, top product."""
    return summary_of(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir))


# ---------------------------------------------------------------- city report

def city_revenue_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer city over the inner join, with distinct buyers."""
    return agg.city_report(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir),
                           agg.RAW)


CITY_REVENUE_RAW_SQL = """
SELECT c.city, CAST(count(*) AS BIGINT) AS total_transactions,
       sum(CAST(s.quantity AS DOUBLE) * s.price) AS city_revenue,
       CAST(count(DISTINCT s.customer_id) AS BIGINT) AS unique_customers
FROM sale_docs s JOIN customer_docs c ON s.customer_id = c.id
GROUP BY c.city
"""


def city_revenue_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer city as served on demand: null keys match, revenue rounded."""
    return agg.city_report(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir),
                           agg.LIVE)


CITY_REVENUE_LIVE_SQL = """
SELECT c.city, CAST(count(*) AS BIGINT) AS total_transactions,
       round_even(coalesce(sum(CAST(s.quantity AS DOUBLE) * s.price), 0.0), 2) AS city_revenue
FROM sale_docs s JOIN customer_docs c ON s.customer_id IS NOT DISTINCT FROM c.id
GROUP BY c.city
"""


def city_revenue_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw city report in stored order with an explicit rank."""
    report = agg.city_report(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir),
                             agg.RAW)
    ranked = rank_rows(report, revenue_order("city_revenue", "city"))
    return ranked.select("rank", "city", "total_transactions", "city_revenue",
                         "unique_customers")


def city_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per (city, product) over the unvalidated inner join."""
    return agg.city_product_report(sale_docs(spark, tables_dir),
                                   customer_docs(spark, tables_dir))


CITY_PRODUCT_REVENUE_SQL = """
SELECT c.city, s.product, CAST(count(*) AS BIGINT) AS transactions,
       sum(CAST(s.quantity AS DOUBLE) * s.price) AS revenue
FROM sale_docs s JOIN customer_docs c ON s.customer_id = c.id
GROUP BY c.city, s.product
"""


def city_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest-revenue products of every city (null city included)."""
    pairs = agg.city_product_report(sale_docs(spark, tables_dir),
                                    customer_docs(spark, tables_dir))
    kept = pairs.where(F.col("product").isNotNull() & F.col("revenue").isNotNull()
                       & ~F.isnan("revenue"))
    top = top_k_per_group(kept, "city", [F.desc("revenue"), F.asc("product")], 3)
    return top.select("city", "rank", "product", "revenue")


CITY_TOP_PRODUCTS_SQL = """
WITH pairs AS (
  SELECT c.city, s.product, sum(CAST(s.quantity AS DOUBLE) * s.price) AS revenue
  FROM sale_docs s JOIN customer_docs c ON s.customer_id = c.id
  GROUP BY c.city, s.product),
kept AS (SELECT * FROM pairs WHERE product IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)),
ranked AS (
  SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY revenue DESC, product) AS INTEGER) AS rank,
         product, revenue FROM kept)
SELECT * FROM ranked WHERE rank <= 3
"""


PRODUCT_REVENUE_RANKED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN isnan(total_revenue) THEN 0 ELSE 1 END,
                                        total_revenue DESC NULLS LAST, product ASC NULLS LAST) AS INTEGER) AS rank,
       product, total_sales, total_quantity, avg_price, total_revenue
FROM ({PRODUCT_REVENUE_RAW_SQL})
"""

CITY_REVENUE_RANKED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN isnan(city_revenue) THEN 0 ELSE 1 END,
                                        city_revenue DESC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS rank,
       city, total_transactions, city_revenue, unique_customers
FROM ({CITY_REVENUE_RAW_SQL})
"""

CUSTOMER_SPEND_PROFILE_SQL = f"""
WITH c AS (SELECT id, list_sort(list_distinct(list(city) FILTER (WHERE city IS NOT NULL))) AS cities,
                  CAST(count(*) AS BIGINT) AS matches
           FROM customer_docs WHERE id IS NOT NULL GROUP BY id)
SELECT s.customer_id, s.purchase_count, s.customer_total,
       coalesce(c.cities, CAST([] AS VARCHAR[])) AS cities, coalesce(c.matches, 0) AS matches
FROM ({CUSTOMER_SPEND_SQL}) s LEFT JOIN c ON s.customer_id = c.id
"""

SALES_SUMMARY_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM sale_docs) AS total_sales,
       (SELECT CAST(count(*) AS BIGINT) FROM customer_docs) AS total_customers,
       round_even((SELECT coalesce(sum(CAST(quantity AS DOUBLE) * price), 0.0) FROM sale_docs), 2) AS total_revenue,
       struct_pack(name := (SELECT product FROM ({TOP_PRODUCT_SQL}))) AS top_product
"""


# ------------------------------------------------------------ repeat buyers

def repeat_buyers_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer city: buyers (distinct customer ids with a sale),
    repeat buyers (two or more sales documents) and their share.

    Sales are counted per customer_id first; the join then carries one row
    per buyer, and a buyer whose id is held by several customer documents
    counts once in each of their cities.
    """
    per_buyer = (sale_docs(spark, tables_dir).where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_sales")))
    cities = (customer_docs(spark, tables_dir).where(F.col("id").isNotNull())
              .select(F.col("id").alias("_cid"), "city").distinct())
    joined = per_buyer.join(cities, per_buyer["customer_id"] == cities["_cid"], "inner")
    out = joined.groupBy("city").agg(F.count(F.lit(1)).alias("buyers"),
                                     F.count(F.when(F.col("_sales") >= 2, True)).alias("repeat_buyers"))
    return out.withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))


REPEAT_BUYERS_BY_CITY_SQL = """
WITH b AS (SELECT customer_id, count(*) AS n FROM sale_docs WHERE customer_id IS NOT NULL GROUP BY customer_id),
c AS (SELECT DISTINCT id, city FROM customer_docs WHERE id IS NOT NULL)
SELECT c.city, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE b.n >= 2) AS BIGINT) AS repeat_buyers,
       count(*) FILTER (WHERE b.n >= 2) / count(*) AS repeat_share
FROM b JOIN c ON b.customer_id = c.id GROUP BY c.city
"""


# -------------------------------------------------------------- price spread

def product_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, how its unit price varies (discounts): lowest, highest
    and number of distinct prices, priced documents, and the share of them
    sold below the highest price. Null and NaN prices are left out.

    Documents are first counted per (product, price), a partial aggregation;
    the share below the highest price is the priced documents less those at
    the highest price, taken with ``max_by`` in the same aggregate.
    """
    priced = sale_docs(spark, tables_dir).where(F.col("price").isNotNull() & ~F.isnan("price"))
    per_price = priced.groupBy("product", "price").agg(F.count(F.lit(1)).alias("_n"))
    out = per_price.groupBy("product").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("distinct_prices"), F.sum("_n").alias("documents"),
        F.max_by("_n", "price").alias("_at_max"))
    return out.select("product", "min_price", "max_price", "distinct_prices", "documents",
                      ((F.col("documents") - F.col("_at_max")) / F.col("documents"))
                      .alias("discounted_share"))


PRODUCT_PRICE_SPREAD_SQL = """
WITH p AS (
  SELECT product, price, count(*) AS n FROM sale_docs
  WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY product, price)
SELECT product, min(price) AS min_price, max(price) AS max_price,
       CAST(count(*) AS BIGINT) AS distinct_prices, CAST(sum(n) AS BIGINT) AS documents,
       (sum(n) - arg_max(n, price)) / sum(n) AS discounted_share
FROM p GROUP BY product
"""


# ----------------------------------------------------------------- age bands

def revenue_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ten-year age band of customers with a valid age (1 to 119):
    joined sales, revenue and distinct buyers, over the inner join on
    customer_id = id (a sale counts once per matching customer document).
    Sales are aggregated per customer_id before the join."""
    per_customer = agg.spend_by_customer_id(sale_docs(spark, tables_dir), agg.RAW)
    customers = (customer_docs(spark, tables_dir)
                 .where((F.col("age") > 0) & (F.col("age") < 120))
                 .withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int")))
    joined = join_to_customers(per_customer, customers, "age_band")
    return (joined.groupBy("age_band")
            .agg(F.sum("_n").cast("bigint").alias("transactions"),
                 F.sum("_amt").alias("revenue"),
                 F.count_distinct("customer_id").alias("buyers")))


REVENUE_BY_AGE_BAND_SQL = """
SELECT CAST(floor(c.age / 10) * 10 AS INTEGER) AS age_band, CAST(count(*) AS BIGINT) AS transactions,
       sum(CAST(s.quantity AS DOUBLE) * s.price) AS revenue,
       CAST(count(DISTINCT s.customer_id) AS BIGINT) AS buyers
FROM sale_docs s JOIN customer_docs c ON s.customer_id = c.id
WHERE c.age > 0 AND c.age < 120
GROUP BY 1
"""
