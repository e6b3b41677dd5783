"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.session import new_work_dir


def stored(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """Write a step's result to the shared folder and read it back, which cuts its lineage."""
    path = new_work_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _with_least_neighbour(pairs: DataFrame) -> DataFrame:
    """Every (u, v) with m, the least of u and all its v. The minimum is taken by
    partial aggregation, so a node with very many links is no bottleneck."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def _both_ways(links: DataFrame) -> DataFrame:
    ends: Column = F.explode(F.array(F.struct(F.col("u"), F.col("v")), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
    return links.select(ends.alias("e")).select("e.u", "e.v")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of links(u, v) with u != v; root is the least node reachable.

    Each round moves every link towards the least node of its component; the
    number of rounds grows with the logarithm of the longest chain. An empty
    link table gives an empty result.
    """
    links = stored(spark, links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        large = _with_least_neighbour(_both_ways(links)).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_least_neighbour(large)
        both = F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u"), F.col("m").alias("v"))))
        links = stored(spark, small.select(both.alias("e")).select("e.u", "e.v").where("u != v").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
