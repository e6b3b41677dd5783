"""Validation rules of the batch job and data-quality checks.

A sale is valid when price > 0 (NaN fails), quantity > 0 and product and
customer_id are present; id and date are not checked. A customer is valid
when 0 < age < 120 and city and id are present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _price_ok() -> Column:
    p = F.col("price")
    return p.isNotNull() & ~F.isnan(p) & (p > 0)


def _quantity_ok() -> Column:
    q = F.col("quantity")
    return q.isNotNull() & (q > 0)


def valid_sale() -> Column:
    return (_price_ok() & _quantity_ok() & F.col("product").isNotNull()
            & F.col("customer_id").isNotNull())


def valid_customer() -> Column:
    a = F.col("age")
    return a.isNotNull() & (a > 0) & (a < 120) & F.col("city").isNotNull() & F.col("id").isNotNull()


def sale_reject_reason() -> Column:
    """The first failed check of a sale, in the order price, quantity,
    product, customer_id; null when the sale is valid."""
    return (F.when(~_price_ok(), F.lit("price"))
            .when(~_quantity_ok(), F.lit("quantity"))
            .when(F.col("product").isNull(), F.lit("product"))
            .when(F.col("customer_id").isNull(), F.lit("customer_id")))


def customer_reject_reason() -> Column:
    """The first failed check of a customer: age, city, id; null when valid."""
    a = F.col("age")
    return (F.when(~(a.isNotNull() & (a > 0) & (a < 120)), F.lit("age"))
            .when(F.col("city").isNull(), F.lit("city"))
            .when(F.col("id").isNull(), F.lit("id")))


def valid_sales(sales: DataFrame) -> DataFrame:
    return sales.where(valid_sale())


def valid_customers(customers: DataFrame) -> DataFrame:
    return customers.where(valid_customer())


QUALITY_RULES = ("price_missing", "price_not_positive", "quantity_missing",
                 "quantity_not_positive", "product_missing", "customer_missing",
                 "orphan", "valid")


def sales_quality(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Documents failing each validation rule, plus orphans and valid ones.

    Sales are first folded per customer_id into per-rule counts, so the
    orphan test joins one row per distinct customer id rather than every
    sale. Output: rule, documents (all eight rules, 0 when none).
    """
    p, q = F.col("price"), F.col("quantity")
    flags = {
        "price_missing": p.isNull(),
        "price_not_positive": p.isNotNull() & (F.isnan(p) | (p <= 0)),
        "quantity_missing": q.isNull(),
        "quantity_not_positive": q <= 0,
        "product_missing": F.col("product").isNull(),
        "customer_missing": F.col("customer_id").isNull(),
        "valid": valid_sale(),
    }
    per_customer = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_docs"),
        *[F.count(F.when(cond, True)).alias(rule) for rule, cond in flags.items()])
    ids = customers.where(F.col("id").isNotNull()).select(F.col("id").alias("cust_id")).distinct()
    marked = per_customer.join(ids, per_customer["customer_id"] == ids["cust_id"], "left")
    is_orphan = F.col("customer_id").isNotNull() & F.col("cust_id").isNull()
    totals = marked.agg(
        *[F.coalesce(F.sum(rule), F.lit(0)).cast("bigint").alias(rule) for rule in flags],
        F.coalesce(F.sum(F.when(is_orphan, F.col("_docs"))), F.lit(0)).cast("bigint").alias("orphan"))
    stack = ", ".join(f"'{rule}', `{rule}`" for rule in QUALITY_RULES)
    return totals.selectExpr(f"stack({len(QUALITY_RULES)}, {stack}) as (rule, documents)")
