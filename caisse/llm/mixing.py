"""Mixing document sources to target weights by weighted fair queueing.

Documents queue in a fixed random order within their source. A document's
virtual finish time is the number of its source's words up to its end divided
by the source's target, so every source reaches its target at time 1. Sorting
all documents by the time at which half of them is served, and cutting before
the words exceed the total budget, gives the mix. A source with a target above its size queues again, up
to three times in all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.operators.components import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
PLACE_BITS = 52
STRETCH_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab to carriage return; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def queue_place() -> Column:
    """A document's place in its source's shuffled queue, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("queue")), 64 - PLACE_BITS)


def _with_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Join on source, where null equals null, and further keys."""
    right = right.withColumnsRenamed({k: f"right_{k}" for k in ("source", *keys)})
    same = [left[k].eqNullSafe(right[f"right_{k}"]) for k in ("source", *keys)]
    return left.join(right, same).drop(*(f"right_{k}" for k in ("source", *keys)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) for sizes(source, size).

    Sources in code point order, null last, take the weights in turn. Targets
    share the total size by weight; none exceeds MOST_REPEATS times its
    source's size, and what it would have had above goes to the others by
    weight. That is min(cap, level * weight) for the one level at which the
    targets add up, the largest of the levels found with the sources of lowest
    cap per weight capped. The window runs over one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    shared = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    cap = F.col("source_size") * float(MOST_REPEATS)
    earlier = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))) \
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    return shared.withColumn("level", level).withColumn("level", F.max("level").over(everything)) \
        .select("source", "source_size", F.least(cap, F.col("level") * F.col("weight")).alias("target"))


def _middle(turn: int | Column) -> Column:
    """Virtual time at which half of a document is served in the source's given
    turn: its finish time less half its share. Null where nothing is wanted."""
    return F.try_divide(turn * F.col("source_size") + F.col("words") - F.col("size") / 2, F.col("target"))


def mix_sources(spark: SparkSession, documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes each row of documents(doc_id, text, source).

    Returns doc_id, source, place (in the source's queue), size (words),
    source_size, target, copies (0 to MOST_REPEATS) and taken, the words taken
    with repeats. A null source is a source like any other. Empty and null
    texts hold no words; they are taken along with their neighbours in the
    queue. Rows equal in doc_id and text share a place and are taken together.
    Where a source holds no word, none of its rows is taken.
    """
    sized = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", queue_place().alias("place"), word_count(F.col("text")).alias("size"))
    queued = stored(spark, sized, "sizes")
    targets = stored(spark, source_targets(queued, weights), "targets")
    count, budget = queued.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()

    # running sums over a source of any size: over short stretches of its queue, then inside each stretch
    stretches = max(6, (count // STRETCH_ROWS).bit_length())
    queued = queued.withColumn("stretch", F.shiftright("place", PLACE_BITS - stretches))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = queued.groupBy("source", "stretch").agg(F.sum("size").alias("words")) \
        .select("source", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("source", "stretch").orderBy("place"))
    timed = _with_source(_with_source(queued.withColumn("inside", inside), sums, "stretch"), targets) \
        .withColumn("words", F.col("before") + F.col("inside")).drop("before", "inside", "stretch")
    timed = stored(spark, timed, "queues")

    turns = timed.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
    ordered = turns.select(_middle(F.col("turn")).alias("middle"), "size").repartitionByRange("middle").withColumn("part", F.spark_partition_id())
    cut = _last_within(stored(spark, ordered, "service-times"), budget)
    copies = sum((F.when(_middle(turn) <= cut, 1).otherwise(0) for turn in range(MOST_REPEATS)), F.lit(0))
    return timed.withColumn("copies", copies.cast("long")).withColumn("taken", F.col("copies") * F.col("size")).drop("words")


def _last_within(ordered: DataFrame, budget: int) -> float:
    """The last time in the range-sorted ordered(middle, size, part) up to which the
    words are within the budget. Only the part that exceeds it is looked at row by row."""
    sums = ordered.groupBy("part").agg(F.sum("size").alias("words"), F.max("middle").alias("last"))
    upto = sums.withColumn("upto", F.sum("words").over(Window.orderBy("part")))
    last = upto.where(F.col("upto") <= budget).agg(F.max("last")).first()[0]
    beyond = upto.where(F.col("upto") > budget).orderBy("part").first()
    if beyond:
        rows = ordered.where(F.col("part") == beyond["part"]).select("middle", F.sum("size").over(Window.orderBy("middle")).alias("upto"))
        last = rows.where(F.col("upto") <= budget - beyond["upto"] + beyond["words"]).agg(F.max("middle")).first()[0] or last
    return -1.0 if last is None else last


def mixed_documents(spark: SparkSession, documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: the rows of documents, each as often as it is taken.

    Copies only fall along a source's queue, so one row per source and number
    of copies, the last place that has as many, is all that the texts meet.
    """
    lasts = mix_sources(spark, documents, weights).where("copies > 0").groupBy("source", "copies").agg(F.max("place").alias("last"))
    steps = lasts.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("last", "copies"))).alias("steps"))
    # the row travels as one column, so that no name of the caller's is taken
    placed = _with_source(documents.select("source", queue_place().alias("place"), F.struct(*documents.columns).alias("row")), steps)
    copies = F.filter("steps", lambda s: s["last"] >= F.col("place"))[0]["copies"]
    taken = F.when(F.col("place") <= F.array_max("steps")["last"], copies)
    return placed.select("row", F.explode(F.sequence(F.lit(1).cast("long"), taken))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, target and words taken of every document in a mix of all sources to weights 5, 2, 1."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(spark, documents).select("doc_id", "size", "source_size", "target", "taken")
