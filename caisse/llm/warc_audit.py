"""Fixity audit of web archive (WARC) replicas with Merkle trees.

Every record is hashed, the hashes of each range of offsets are hashed in
order, and so on up to one root per archive file. Replicas with equal roots are
equal; below unequal roots only the branches that differ are followed, down to
the damaged ranges, whose records are matched by id and digest. Only hashes are shuffled, never records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.operators.components import stored

ARCHIVE_BYTES = 32 << 20
LEAF_BYTES_LOG = 16
FANOUT_LOG = 5


def warc_record(url: Column, page_id: Column, body: Column) -> Column:
    """A WARC 1.0 resource record as binary: header lines, an empty line, the body and two line ends."""
    content = F.encode(F.coalesce(body, F.lit("")), "utf-8")
    lines = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                     F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(lines, "utf-8"), content, F.encode(F.lit("\r\n\r\n"), "utf-8"))


def archive_records(pages: DataFrame) -> DataFrame:
    """(archive, page_id, record) of pages(page_id, url, html), in files of about ARCHIVE_BYTES.

    The order inside a file is that of page_id. Null fields are written empty.
    """
    total = pages.agg(F.coalesce(F.sum(F.octet_length("html")), F.lit(0))).first()[0]
    archive = F.format_string("pages-%06d.warc", F.pmod(F.xxhash64("page_id"), F.lit(total // ARCHIVE_BYTES + 1)))
    return pages.select(archive.alias("archive"), "page_id", warc_record(F.col("url"), F.col("page_id"), F.col("html")).alias("record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, offset, page_id, length, digest) of archive records; each begins where the one before ends."""
    hashed = records.select("archive", "page_id", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    earlier = Window.partitionBy("archive").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.select("archive", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"), "page_id", "length", "digest")


def tree_levels(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """Levels of the tree from the ranges of records up to the roots, as (archive, range, digest)."""
    tree = []
    below, place, shift = hashes, "offset", LEAF_BYTES_LOG
    for _ in range(levels):
        # a range holds no more records than its bytes allow, and an inner node at most 2**FANOUT_LOG children
        ordered = F.sort_array(F.collect_list(F.struct(place, "digest")))
        joined = F.array_join(F.transform(ordered, lambda c: F.concat(c[place].cast("string"), F.lit(" "), c["digest"])), "\n")
        below = below.groupBy("archive", F.shiftright(place, shift).alias("range")).agg(F.sha2(F.encode(joined, "utf-8"), 256).alias("digest"))
        tree.append(below)
        place, shift = "range", FANOUT_LOG
    return tree


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of two levels whose digests differ or that only one side has."""
    ours = ours.withColumnRenamed("digest", "ours")
    theirs = theirs.select(*keys, F.col("digest").alias("theirs"))
    return ours.join(theirs, keys, "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))


def locate_damage(spark: SparkSession, ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records on which two replicas differ, from record_hashes of each.

    Returns archive, offset, page_id, length and damage: "altered", "missing"
    (theirs lacks it) or "extra" (ours lacks it; offset and length are then
    theirs). A record that only stands at another offset is no damage. Equal replicas, or two empty ones, give no rows.
    """
    ours, theirs = stored(spark, ours, "record-hashes"), stored(spark, theirs, "record-hashes")
    furthest = ours.select("offset").unionByName(theirs.select("offset")).agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0]
    levels = 1 + -(-max(0, furthest.bit_length() - LEAF_BYTES_LOG) // FANOUT_LOG)
    pairs = list(zip(tree_levels(ours, levels), tree_levels(theirs, levels), strict=True))
    damaged = _differing(*pairs[-1], ["archive", "range"]).select("archive", "range")
    for left, right in reversed(pairs[:-1]):
        damaged = _differing(*(_below(side, "range", FANOUT_LOG, damaged) for side in (left, right)), ["archive", "range"]).select("archive", "range")
    damaged = stored(spark, damaged, "damaged-ranges")
    left, right = (_below(side, "offset", LEAF_BYTES_LOG, damaged).withColumn("is_ours", F.lit(mine)) for side, mine in ((ours, True), (theirs, False)))
    # a lost or longer record moves all later ones, so equal records are paired wherever they stand
    lone = _paired(left.unionByName(right), ["archive", "page_id", "digest"]).where(F.col("ours").isNull() | F.col("theirs").isNull())
    single = lone.select("archive", "page_id", "digest", F.col("ours").isNotNull().alias("is_ours"), F.coalesce("ours", "theirs").alias("record")) \
        .select("archive", "page_id", "digest", "is_ours", "record.*")
    damage = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("altered")
    return _paired(single, ["archive", "page_id"]).withColumn("record", F.coalesce("ours", "theirs")) \
        .select("archive", "record.offset", "page_id", "record.length", damage.alias("damage"))


def _paired(records: DataFrame, keys: list[str]) -> DataFrame:
    """(*keys, ours, theirs): the records of both sides with equal keys in pairs, in order of offset; those left over have a null beside them."""
    place = F.row_number().over(Window.partitionBy(*keys, "is_ours").orderBy("offset"))
    record = F.struct("offset", "length")
    return records.withColumn("place", place).groupBy(*keys, "place") \
        .agg(F.min(F.when(F.col("is_ours"), record)).alias("ours"), F.min(F.when(~F.col("is_ours"), record)).alias("theirs")).drop("place")


def _below(level: DataFrame, place: str, shift: int, damaged: DataFrame) -> DataFrame:
    """The rows of a level under damaged ranges of the level above."""
    parents = damaged.select("archive", F.col("range").alias("parent"))
    return level.withColumn("parent", F.shiftright(place, shift)).join(parents, ["archive", "parent"], "left_semi").drop("parent")
