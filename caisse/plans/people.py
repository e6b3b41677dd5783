"""One record per customer: documents of the same person found and merged.

The customers collection holds people several times, under one id with other
fields or under another id with the same email. Reports by customer then count
a person more than once and split their purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.operators.aggregates import RAW, spend_by_customer_id
from caisse.operators.components import connected_components
from caisse.operators.joins import salted_join
from caisse.session import new_work_dir
from caisse.sources.store import collection
from caisse.sources.tables import customer_docs, sale_docs

MERGED_FIELDS = ("name", "email", "city", "age")
DOCUMENT = "document "


def shared_keys(customers: DataFrame) -> DataFrame:
    """(u, v): customer documents and the ids and emails that they share with others.

    Emails compare without case and surrounding white space; null ids and null
    or blank emails are shared with no one.
    """
    email = F.lower(F.regexp_replace("email", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    keys = F.array(F.concat(F.lit("id "), F.col("id")), F.concat(F.lit("email "), F.when(email != "", email)))
    held = customers.select(F.concat(F.lit(DOCUMENT), F.col("_id")).alias("u"), F.explode(keys).alias("v")).where("v is not null")
    several = held.groupBy(F.col("v").alias("key")).count().where("count > 1").select("key")
    return salted_join(held, several, "v", "key").select("u", "v")


def people_of(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """(_id, person_id) of every customer document; person_id is the least _id
    among the documents that shared ids and emails connect, over any number of steps."""
    # documents sort before the emails and ids that connect them, so a root is always a document
    linked = connected_components(spark, shared_keys(customers)).where(F.startswith("node", F.lit(DOCUMENT)))
    named = linked.select(*[F.substring(c, len(DOCUMENT) + 1, 1 << 30).alias(name) for c, name in (("node", "linked_id"), ("root", "person_id"))])
    return customers.select("_id").join(named, F.col("_id") == F.col("linked_id"), "left") \
        .select("_id", F.coalesce("person_id", "_id").alias("person_id"))


def merged_people(customers: DataFrame, members: DataFrame, sales: DataFrame) -> DataFrame:
    """One record per person with the newest known value of each field and all purchases.

    Sales are folded per customer id before they meet the people, and an id
    belongs to one person only, so no purchase counts twice.
    """
    documents = customers.join(members, "_id")
    newest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_id"))).alias(c) for c in MERGED_FIELDS]
    people = documents.groupBy("person_id").agg(F.count(F.lit(1)).alias("documents"), *newest)
    ids = documents.where("id is not null").select("id", "person_id").distinct()
    spend = ids.join(spend_by_customer_id(sales, RAW).withColumnRenamed("customer_id", "id"), "id") \
        .groupBy("person_id").agg(F.sum("_n").alias("purchase_count"), F.sum("_amt").alias("customer_total"))
    return people.join(spend, "person_id", "left").select(
        "person_id", "documents", *MERGED_FIELDS, F.coalesce("purchase_count", F.lit(0).cast("long")).alias("purchase_count"), "customer_total")


def customer_master(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Store the merged customers and, beside them, which document belongs to whom."""
    root = out_root or new_work_dir(spark, "customer-master")
    customers = customer_docs(spark, tables_dir)
    members, people = collection(spark, root, "customer_people"), collection(spark, root, "customer_master")
    members.replace(people_of(spark, customers))
    people.replace(merged_people(customers, members.read(), sale_docs(spark, tables_dir)))
    return people.read()
