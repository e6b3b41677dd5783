"""The three revenue reports (product, city, customer) in three profiles.

Profiles are the three ways the application has always computed them:

* ``raw``   every document counts as it is; empty sums stay null; the city
            report adds distinct buyers.
* ``live``  as served on demand: empty sums become 0, money and means are
            rounded to two places (half-even on the exact binary value) and a
            null customer_id matches customers whose id is null.
* ``clean`` over validated rows only; a row with a null sale id is summed but
            not counted, as the batch job's counting does.

All aggregates are algebraic, so Spark plans them as partial (map-side) plus
final hash aggregation; a hot product or customer collapses to one row per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.functions.numbers import round_half_even
from caisse.operators.amounts import line_total
from caisse.operators.joins import join_to_customers

RAW, LIVE, CLEAN = "raw", "live", "clean"
PROFILES = (RAW, LIVE, CLEAN)


def _check(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")


def _row_count(profile: str) -> Column:
    # The batch job counts a group's rows by their first field, the sale id.
    return F.count("id") if profile == CLEAN else F.count(F.lit(1))


def product_report(sales: DataFrame, profile: str = RAW) -> DataFrame:
    """Per product: sale count, units, unweighted mean price and revenue.

    Output: product, total_sales, total_quantity, avg_price, total_revenue.
    A null product is one group.
    """
    _check(profile)
    agg = (sales.withColumn("_amount", line_total())
           .groupBy("product")
           .agg(_row_count(profile).alias("total_sales"),
                F.sum("quantity").alias("total_quantity"),
                F.avg("price").alias("avg_price"),
                F.sum("_amount").alias("total_revenue")))
    if profile == LIVE:
        agg = agg.select(
            "product", "total_sales",
            F.coalesce("total_quantity", F.lit(0).cast("bigint")).alias("total_quantity"),
            round_half_even("avg_price").alias("avg_price"),
            round_half_even(F.coalesce("total_revenue", F.lit(0.0))).alias("total_revenue"))
    return agg.select("product", F.col("total_sales").cast("bigint"),
                      F.col("total_quantity").cast("bigint"), "avg_price", "total_revenue")


def customer_report(sales: DataFrame, profile: str = RAW) -> DataFrame:
    """Per customer_id (no join, orphans stay): purchases and spend.

    Output: customer_id, purchase_count, customer_total.
    """
    _check(profile)
    return (sales.withColumn("_amount", line_total())
            .groupBy("customer_id")
            .agg(_row_count(profile).cast("bigint").alias("purchase_count"),
                 F.sum("_amount").alias("customer_total")))


def spend_by_customer_id(sales: DataFrame, profile: str = RAW, *extra_keys: str) -> DataFrame:
    """Pre-aggregation feeding the joins: per customer_id (and ``extra_keys``)
    the row count ``_n`` and the summed line totals ``_amt``."""
    return (sales.withColumn("_amount", line_total())
            .groupBy("customer_id", *extra_keys)
            .agg(_row_count(profile).alias("_n"), F.sum("_amount").alias("_amt")))


def totals_by_city(per_customer: DataFrame, customers: DataFrame, null_safe: bool = False) -> DataFrame:
    """Unrounded totals per customer city from per-customer ones (``_n``, ``_amt``).

    Customers are folded to (id, city, copies) first, so a buyer appears once
    in each of their cities: counting rows counts distinct buyers, and the many
    customers without an id meet the null customer_id as one row per city. A
    sale matching k customer documents counts k times, as the row-level join
    would. Output: city, total_transactions, city_revenue, unique_customers.
    """
    folded = customers.groupBy("id", "city").agg(F.count(F.lit(1)).alias("_copies"))
    joined = join_to_customers(per_customer, folded, "city", "_copies", null_safe=null_safe)
    return joined.groupBy("city").agg(
        F.sum(F.col("_n") * F.col("_copies")).cast("bigint").alias("total_transactions"),
        F.sum(F.col("_amt") * F.col("_copies")).alias("city_revenue"),
        F.count("customer_id").alias("unique_customers"))


def city_report(sales: DataFrame, customers: DataFrame, profile: str = RAW) -> DataFrame:
    """Per customer city: joined rows, revenue and (raw only) distinct buyers.

    Sales are folded per customer_id before they meet the customers.
    Output: city, total_transactions, city_revenue [, unique_customers].
    """
    _check(profile)
    out = totals_by_city(spend_by_customer_id(sales, profile), customers, null_safe=(profile == LIVE))
    if profile == LIVE:
        out = out.withColumn("city_revenue",
                             round_half_even(F.coalesce("city_revenue", F.lit(0.0))))
    return out if profile == RAW else out.drop("unique_customers")


def city_product_report(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (city, product) over the unvalidated inner join.

    Output: city, product, transactions, revenue.
    """
    per_customer = spend_by_customer_id(sales, RAW, "product")
    joined = join_to_customers(per_customer, customers, "city")
    return (joined.groupBy("city", "product")
            .agg(F.sum("_n").cast("bigint").alias("transactions"),
                 F.sum("_amt").alias("revenue")))


def product_totals(sales: DataFrame) -> DataFrame:
    """Per product: documents, revenue (0 when no amount) and units (0 when none).

    The input of the top-product choice and the headline summary.
    """
    return (sales.withColumn("_amount", line_total())
            .groupBy("product")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("total_revenue"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity")))
