"""Sales prepared for analysts outside the company.

Names, emails and customer ids are left out, and no buyer can be told by city
and age: both are blanked where fewer than ten buyers share them.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.operators.joins import salted_join
from caisse.plans.periods import MONTHLY_REVENUE_SQL, purchase_day
from caisse.session import new_work_dir
from caisse.sources.store import collection
from caisse.sources.tables import customer_docs, sale_docs

FEWEST_BUYERS = 10


def buyer_groups(sales: DataFrame, customers: DataFrame, fewest: int = FEWEST_BUYERS) -> DataFrame:
    """(id, city, age_band) of the buyers whose city and age band at least
    ``fewest`` different buyers share; a null city or band counts as a value.

    A buyer is described by the customer document with the greatest _id. Ages
    outside 1 to 119 have no band.
    """
    latest = (customers.where("id is not null").groupBy("id")
              .agg(F.max_by(F.struct("city", "age"), "_id").alias("latest")).select("id", "latest.*"))
    tens = F.floor(F.col("age") / 10) * 10
    band = F.when(F.col("age").between(1, 119), F.concat_ws("-", tens.cast("string"), (tens + 9).cast("string")))
    buyers = sales.select(F.col("customer_id").alias("id")).distinct().join(latest, "id") \
        .select("id", "city", band.alias("age_band"))
    shared = F.to_json(F.struct("city", "age_band"))
    buyers = buyers.withColumn("alike", shared)
    large = buyers.groupBy(F.col("alike").alias("group")).count().where(F.col("count") >= fewest).select("group")
    return salted_join(buyers, large, "alike", "group").select("id", "city", "age_band")


def anonymous_rows(sales: DataFrame, customers: DataFrame, secret: str | None = None) -> DataFrame:
    """One row per sales document: buyer, product, quantity, price, sale_month, city, age_band.

    ``buyer`` is a hash of the customer id behind a secret, so nobody can find
    an id by hashing all of them. Each call makes up its own secret; to give
    buyers the same value in several releases, pass one and keep it private.
    """
    secret = secret or secrets.token_hex(32)
    groups = buyer_groups(sales, customers)
    rows = sales.select("customer_id", "product", "quantity", "price",
                        F.date_format(purchase_day("date"), "yyyy-MM").alias("sale_month"))
    return salted_join(rows, groups, "customer_id", "id", "left").select(
        F.sha2(F.concat(F.lit(secret), "customer_id"), 256).alias("buyer"),
        "product", "quantity", "price", "sale_month", "city", "age_band")


def anonymous_sales(spark: SparkSession, tables_dir: str, out_root: str | None = None, secret: str | None = None) -> DataFrame:
    """Write the anonymous sales as a table that holds no other column, and read it back."""
    target = collection(spark, out_root or new_work_dir(spark, "anonymous-sales"), "anonymous_sales")
    target.replace(anonymous_rows(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir), secret))
    return target.read()


# with {secret} for the text before the hashed ids
ANONYMOUS_SALES_SQL = MONTHLY_REVENUE_SQL.split("SELECT strftime")[0] + """
, l AS (SELECT id, city, CASE WHEN age BETWEEN 1 AND 119 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9) END AS band
        FROM customer_docs WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY _id DESC) = 1),
b AS (SELECT *, count(*) OVER (PARTITION BY city, band) AS buyers FROM l WHERE id IN (SELECT customer_id FROM sale_docs))
SELECT sha256('{secret}' || customer_id) AS buyer, product, quantity, price, strftime(sd, '%Y-%m') AS sale_month,
       CASE WHEN buyers >= 10 THEN city END AS city, CASE WHEN buyers >= 10 THEN band END AS age_band
FROM p LEFT JOIN b ON b.id = customer_id
"""
