"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Because the threshold does not depend on a document's length, fingerprints of
very unequal documents compare fairly, and the fingerprint of several texts
together is the union of theirs. The least hash is kept even above the
threshold, so that no text with words has an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.operators.components import stored

SHINGLE_WORDS = 5
KEPT_FRACTION = 2
HASH_DIGITS = 12


def shingle_sketch(frame: DataFrame, text: str, sketch: str, fraction: int = KEPT_FRACTION) -> DataFrame:
    """Add the sorted array of kept shingle hashes of a text column.

    Words are separated by white space; case counts. A text of one to four
    words is one shingle; a null text or one without words has an empty sketch.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = frame.withColumn("_words", words).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))).drop("_words")
    at = F.sequence(F.lit(0), F.greatest(F.size("_hashes") - SHINGLE_WORDS, F.lit(0)))
    shingle = F.transform(at, lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get("_hashes", i + k) for k in range(SHINGLE_WORDS)]), 64 - 4 * HASH_DIGITS))
    every = hashed.withColumn("_shingles", F.when(F.size("_hashes") > 0, shingle).otherwise(F.array().cast("array<long>"))).drop("_hashes")
    below = F.filter("_shingles", lambda h: h < (1 << 4 * HASH_DIGITS) // fraction)
    least = F.array_compact(F.array(F.array_min("_shingles")))
    return every.withColumn(sketch, F.sort_array(F.array_union(below, least))).drop("_shingles")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all, 0 to 1; two texts without words are alike."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of a's shingles that b has too; a text without words is in every text."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together."""
    return F.sort_array(F.array_union(a, b))


def as_text(sketch: Column) -> Column:
    """A fingerprint as a string of fixed-width hexadecimal hashes."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), HASH_DIGITS, "0")), "")


def with_next(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text, sketch) with next_text and next_sketch, those of
    the next document by doc_id and text; after the last comes the first.

    Documents are dealt to stretches of about as many rows each, and each
    stretch also gets the first document of the one after it. A table of one row
    per stretch is all that needs a window over everything.
    """
    count = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = documents.agg(F.percentile_approx("doc_id", [i / count for i in range(1, count)])).first()[0] or []
    ends = sorted(set(ends))
    # the number of ends up to the id, by halving steps
    steps = F.lit([1 << k for k in reversed(range(len(ends).bit_length()))] or [0])
    stretch = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(F.lit(ends), at + step - 1) <= F.col("doc_id"), at + step).otherwise(at)) if ends else F.lit(0)
    heads = documents.select("doc_id", stretch.alias("stretch")).groupBy("stretch").agg(F.min("doc_id").alias("head"))
    everything = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("stretch").over(Window.orderBy("stretch")), F.last("stretch").over(everything))
    heads = stored(spark, heads.select("stretch", "head", before.alias("before")), "stretches")
    # out of a generator, so that the optimiser does not look for doc_id among the heads
    dealt = documents.withColumn("stretch", F.explode(F.array(stretch))).join(F.broadcast(heads), "stretch")
    places = F.array(F.struct(F.col("stretch").alias("at"), F.lit(False).alias("guest")), F.struct(F.col("before").alias("at"), F.lit(True).alias("guest")))
    placed = dealt.withColumn("place", F.explode(F.when(F.col("doc_id").eqNullSafe(F.col("head")), places).otherwise(F.slice(places, 1, 1))))
    order = Window.partitionBy("place.at").orderBy("place.guest", "doc_id", "text")
    return placed.withColumns({"next_text": F.lead("text").over(order), "next_sketch": F.lead("sketch").over(order)}).where("not place.guest") \
        .select("doc_id", "text", "sketch", "next_text", "next_sketch")
