"""Exact duplicates by recipes of content-defined chunks.

Every text is cut where its own bytes say so, which makes equal texts fall into
equal chunks. Chunks are compared once for the whole corpus and then stand for
their text by a number, so whole documents are never moved: two texts are equal
when their lists of chunk numbers are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.operators.components import stored
from caisse.llm.tokens import text_bytes
from caisse.operators.joins import salted_join

LEAST_CHUNK, GREATEST_CHUNK = 512, 16_384
CUT_BITS = 11              # one place in 2**11 is a cut
BLOCK_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
CUT_TEXTS = pa.schema([("doc_id", pa.int64()), ("text_sha256", pa.string()), ("chunks", pa.list_(pa.binary()))])


def _places(raw: bytes) -> Iterator[int]:
    """Places after eight bytes whose hash begins with CUT_BITS zeros."""
    for begin in range(0, len(raw) - 7, BLOCK_BYTES):
        count = min(BLOCK_BYTES, len(raw) - 7 - begin)
        eights = np.ndarray(count, "<u8", raw, begin, (1,))
        yield from (np.flatnonzero((eights * _SPREAD) >> np.uint64(64 - CUT_BITS) == 0) + begin + 8).tolist()


def chunks(raw: bytes) -> list[bytes]:
    """The chunks that make up ``raw``; cuts depend on nothing but the bytes
    since the last one. No bytes give no chunks."""
    found, last = [], 0
    for place in [*(_places(raw) if len(raw) > LEAST_CHUNK else ()), len(raw)]:
        while place - last > GREATEST_CHUNK:
            found.append(raw[last : last + GREATEST_CHUNK])
            last += GREATEST_CHUNK
        if place - last >= LEAST_CHUNK or place == len(raw) > last:
            found.append(raw[last:place])
            last = place
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, at = text_bytes(batch["text"])
        rows, held = [], 0
        for doc_id, begin, end in zip(batch["doc_id"].to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
            text = raw[begin:end].tobytes().lower()      # of bytes, only A-Z have a lower case
            rows.append({"doc_id": doc_id, "text_sha256": hashlib.sha256(text).hexdigest(), "chunks": chunks(text)})
            held += len(text)
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, CUT_TEXTS)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, CUT_TEXTS)


def _told_apart(spark: SparkSession, recipes: DataFrame) -> DataFrame | None:
    """(place, others): where a recipe's chunk shares its number with another
    text, and which of these texts it is. None when all numbers are unique."""
    pieces = recipes.select("place", F.posexplode(F.arrays_zip("numbers", "chunks")).alias("at", "piece")).select("place", "at", "piece.*") \
        .withColumnsRenamed({"numbers": "number", "chunks": "chunk"})
    shared = pieces.select("number", "chunk").distinct().groupBy("number").count().where("count > 1").select("number")
    shared = stored(spark, shared, "shared-numbers")
    if shared.isEmpty():
        return None
    unclear = pieces.join(shared, "number")
    which = unclear.select("number", "chunk").distinct().withColumn("which", F.row_number().over(Window.partitionBy("number").orderBy("chunk")))
    return unclear.join(which, ["number", "chunk"]).groupBy("place").agg(F.array_sort(F.collect_list(F.struct("at", "which"))).alias("others"))


def exact_duplicates(spark: SparkSession, documents: DataFrame, number_bits: int = 64) -> DataFrame:
    """Every document with the one that stays of those with an equal text.

    Input: doc_id and text; other columns are ignored. Texts are equal when
    they are identical after lower-casing A-Z; null counts as empty, and empty
    texts equal each other. The greatest doc_id stays; of rows that repeat it,
    one. A chunk's number is the top ``number_bits`` of a hash; different chunks
    with one number are told apart by their bytes.

    Output: doc_id, keep_id, group_size, kept, text_sha256 (of the lower-cased text).
    """
    cut = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut, "doc_id long, text_sha256 string, chunks array<binary>")
    numbers = F.transform("chunks", lambda chunk: F.shiftright(F.xxhash64(chunk), 64 - number_bits))
    recipes = stored(spark, cut.withColumns({"numbers": numbers, "place": F.monotonically_increasing_id()}), "recipes")
    others = _told_apart(spark, recipes)
    if others is None:
        recipes = recipes.withColumn("others", F.lit(None).cast("string"))
    else:
        recipes = recipes.join(others, "place", "left")
    groups = recipes.groupBy("numbers", "others").agg(F.max(F.struct("doc_id", "place")).alias("stays"), F.count(F.lit(1)).alias("group_size"),
                                                     F.min("text_sha256").alias("group_sha256"))
    several = stored(spark, groups.where("group_size > 1").select("group_sha256", "stays", "group_size"), "equal-texts")
    # a group's rows find it by the digest that they share
    known = salted_join(recipes.select("doc_id", "place", "text_sha256"), several, "text_sha256", "group_sha256", "left")
    return known.select("doc_id", F.when(F.col("stays").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
                        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        (F.col("stays").isNull() | (F.col("place") == F.col("stays.place"))).alias("kept"), "text_sha256")


def documents_by_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with the one of each group of equal texts that stays."""
    return exact_duplicates(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
