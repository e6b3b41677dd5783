"""N-gram Jaccard join: documents whose sets of word shingles overlap enough, exactly.

1. Every text becomes the sorted set of its shingle hashes; equal sets are one node.
2. Two sets that link share a shingle among the first n - ceil(p * n / 100) + 1 of
   each, in any order common to all documents, and k more among the first k more. The
   order used puts shingles that very many documents share last. k is a share of the set's
   size; a set with no more than the least partner's k of these shingles in other sets
   links with nothing. The others that hold a
   shingle form its group, named after their least node; the shingles of a group of
   copies name mostly the same node, so a document joins few groups.
3. Inside a group every document is compared with its leader, the least node that can
   link at all, which settles copies at linear cost. The rest are queries of a T-occurrence search over the group's
   inverted lists (DivideSkip): short lists are heap-merged, long ones binary-probed.
4. A group too large for one task is cut into parts. Documents of different parts that
   the leader, which is in every part, does not settle are compared again, part by part.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.operators.components import connected_components, stored
from caisse.llm.tokens import mix, shingle_sets

SIMILAR_PERCENT = 75
FREQUENT_SHARE = 1000
COUNTED_SHINGLES = 4_000_000
BUCKET_POSTINGS = 200_000
HEAP_ENTRIES = 500
# merging this many entries costs about as much as probing one list
LONG_LIST = 1000
PART_SHINGLES = 2_000_000
SIZE_STEP = 1.01
# k is the set's size over this
MORE_SHARED = 8

Batches = Iterator[pa.RecordBatch]


def size_class(n: int) -> int:
    """Size on a scale of equal ratios, exact enough to tell sets apart that cannot link."""
    return int(math.log(n) / math.log(SIZE_STEP))


def set_id(shingles: np.ndarray) -> int:
    """Hash of a whole set: equal sets, equal ids."""
    return int(mix(mix(shingles + np.uint64(len(shingles))).sum(keepdims=True)).view(np.int64)[0])


def _profiles(batches: Batches) -> Batches:
    """A row per document (doc_id, set_id, n), and a row (shingle, holders, set_id) for
    each shingle that several sets of one block of documents hold."""
    seen, block, size = set(), [], 0

    def frequent() -> Batches:
        if not block:
            return
        shingles = np.concatenate([s for _, s in block])
        shingles.sort()
        values = np.unique(shingles[:-3][shingles[3:] == shingles[:-3]])
        holders = shingles.searchsorted(values, "right") - shingles.searchsorted(values)
        names = np.zeros(len(values), np.int64)
        # the least holder comes last and stays
        for node, held in sorted(block, key=lambda b: b[0], reverse=True) if len(values) else ():
            at = np.minimum(values.searchsorted(held), len(values) - 1)
            names[at[values[at] == held]] = node
        yield _batch(doc_id=None, set_id=names, n=None, shingle=values.view(np.int64), holders=holders)

    for batch in batches:
        ids, sizes = [], []
        for shingles in shingle_sets(batch.column("text")):
            ids.append(set_id(shingles))
            sizes.append(len(shingles))
            if ids[-1] not in seen:
                seen.add(ids[-1])
                block.append((ids[-1], shingles))
                size += len(shingles)
            if size > COUNTED_SHINGLES:
                yield from frequent()
                seen, block, size = set(), [], 0
        yield _batch(doc_id=batch.column("doc_id"), set_id=ids, n=sizes, shingle=None, holders=None)
    yield from frequent()


def _batch(**columns) -> pa.RecordBatch:
    """64-bit columns; None is a column of nulls."""
    rows = max(len(c) for c in columns.values() if c is not None)
    return pa.RecordBatch.from_pydict({k: pa.nulls(rows, pa.int64()) if v is None else v if isinstance(v, pa.Array) else pa.array(v, pa.int64())
                                       for k, v in columns.items()})


def _prefixes(frequent, buckets: int, percent: int):
    """The prefix shingles of each set packed by bucket; for frequent ones, in negative buckets, their group's name."""
    def run(batches: Batches) -> Batches:
        common, names = frequent.value
        for batch in batches:
            seen, shingles, nodes, sizes, groups = set(), [], [], [], [np.zeros((0, 2), np.int64)]
            for found in shingle_sets(batch.column("text")):
                node = set_id(found)
                if node in seen or not len(found):
                    continue
                seen.add(node)
                at = np.searchsorted(common, found)
                often = common[np.minimum(at, len(common) - 1)] == found if len(common) else np.zeros(len(found), bool)
                length = len(found) - math.ceil(percent * len(found) / 100) + 1 + len(found) // MORE_SHARED
                rare = found[~often][:length]
                shingles.append(rare)
                nodes.append(np.full(len(rare), node, np.int64))
                sizes.append(np.full(len(rare), size_class(len(found)), np.uint16))
                if len(rare) < length:
                    named = names[at[often][: length - len(rare)]]
                    groups.append(np.stack([np.full(len(named), node), named], 1))
            if not seen:
                continue
            pairs = np.concatenate(groups)
            shingles, nodes, sizes = np.concatenate(shingles), np.concatenate(nodes), np.concatenate(sizes)
            order = np.argsort(shingles % np.uint64(buckets), kind="stable")
            shingles, nodes, sizes = shingles[order], nodes[order], sizes[order]
            kept, starts = np.unique(shingles % np.uint64(buckets), return_index=True)
            ends = [*starts[1:].tolist(), len(shingles)]
            # 32 bits tell the shingles of a bucket apart well enough: a clash only adds a comparison
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            parts = list(zip(starts.tolist(), ends, strict=False)) if len(shingles) else []
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(kept.astype(np.int64).tolist()[: len(parts)] + [-1 - int(nodes[0]) % buckets] * bool(len(pairs)), pa.int64()),
                "shingles": pa.array([short[a:b].tobytes() for a, b in parts] + [pairs[:, 1].tobytes()] * bool(len(pairs)), pa.binary()),
                "nodes": pa.array([nodes[a:b].tobytes() for a, b in parts] + [pairs[:, 0].tobytes()] * bool(len(pairs)), pa.binary()),
                "sizes": pa.array([sizes[a:b].tobytes() for a, b in parts] + [b""] * bool(len(pairs)), pa.binary())})
    return run


def _shared(percent: int):
    """(node, leader, lists): how many inverted lists of a bucket that hold at least two nodes name each leader.

    A list is cut where the next larger set is too large to link with any smaller one."""
    step = math.ceil(math.log(100 / percent) / math.log(SIZE_STEP)) + 1

    def counted(pairs: np.ndarray) -> pa.Table:
        pairs, lists = np.unique(pairs, axis=0, return_counts=True)
        return pa.table({"node": pairs[:, 0], "leader": pairs[:, 1], "lists": lists})

    def run(table: pa.Table) -> pa.Table:
        nodes = np.frombuffer(b"".join(table["nodes"].to_pylist()), np.int64)
        if table["bucket"][0].as_py() < 0:
            return counted(np.stack([nodes, np.frombuffer(b"".join(table["shingles"].to_pylist()), np.int64)], 1))
        shingles = np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint32)
        sizes = np.frombuffer(b"".join(table["sizes"].to_pylist()), np.uint16).astype(int)
        order = np.lexsort((sizes, shingles))
        shingles, nodes, sizes = shingles[order], nodes[order], sizes[order]
        fresh = np.flatnonzero(np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (np.diff(sizes) > step)]))
        lengths = np.diff(np.append(fresh, len(shingles)))
        leaders = np.minimum.reduceat(nodes, fresh)
        several = np.repeat(leaders != np.maximum.reduceat(nodes, fresh), lengths)
        return counted(np.stack([nodes[several], np.repeat(leaders, lengths)[several]], 1))
    return run


def merged_counts(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The documents of several inverted lists and on how many of the lists each stands.

    A few short lists are heap-merged; many entries, as copies have, are counted in one array."""
    if sum(map(len, lists)) <= HEAP_ENTRIES:
        found = [(doc, sum(1 for _ in same)) for doc, same in groupby(heapq.merge(*map(np.ndarray.tolist, lists)))]
        return np.array([d for d, _ in found], int), np.array([c for _, c in found], int)
    counts = np.bincount(np.concatenate(lists))
    docs = np.flatnonzero(counts)
    return docs, counts[docs]


def divide_skip(lists: list[np.ndarray], needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that stand on at least `needed` of a query's sorted inverted lists, with their counts.

    The long lists, fewer than `needed` of them, are set aside: a document
    must then occur often enough on the others, which are merged, and is looked
    up in the long ones by binary search.
    """
    if len(lists) < needed:
        return np.zeros(0, int), np.zeros(0, int)
    lists = sorted(lists, key=len, reverse=True)
    long = sum(len(entries) > LONG_LIST for entries in lists)
    aside = min(needed - 1, long, int(needed / (0.01 * math.log2(len(lists[0]) + 1) + 1)))
    docs, counts = merged_counts(lists[aside:])
    docs, counts = docs[counts >= needed - aside], counts[counts >= needed - aside]
    for k, entries in enumerate(lists[:aside]):
        if not len(docs):
            break
        at = np.minimum(entries.searchsorted(docs), len(entries) - 1)
        counts = counts + (entries[at] == docs)
        able = counts + aside - k - 1 >= needed
        docs, counts = docs[able], counts[able]
    return docs, counts


def link_sets(sets: list[np.ndarray], leader: int, percent: int) -> tuple[list[int], np.ndarray]:
    """Component (as least position) of each set among the given ones, and the overlap of each with the leader."""
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(i: int, j: int) -> None:
        a, b = sorted((root(i), root(j)))
        parent[b] = a

    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    at = np.minimum(sets[leader].searchsorted(every), len(sets[leader]) - 1)
    of_leader = np.bincount(owner[sets[leader][at] == every], minlength=len(sets))
    for i in np.flatnonzero((100 + percent) * of_leader >= percent * (sizes + sizes[leader])).tolist():
        join(i, leader)
    rest = [i for i in range(len(sets)) if root(i) != root(leader)]
    if rest and len(sets) > 2:
        # the sets are sorted runs, which a stable sort merges with their owners in order
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        ends = np.append(starts[1:], len(every))
        several = ends - starts > 1
        shared, starts, ends = every[starts][several], starts[several], ends[several]
        for i in rest:
            # two documents that are both skipped here are in the leader's component already
            if root(i) == root(leader):
                continue
            at = np.minimum(shared.searchsorted(sets[i]), len(shared) - 1) if len(shared) else np.zeros(0, int)
            at = at[shared[at] == sets[i]] if len(at) else at
            lists = [owner[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            docs, counts = divide_skip(lists, math.ceil(percent * sizes[i] / 100))
            for j in docs[(100 + percent) * counts >= percent * (sizes[i] + sizes[docs])].tolist():
                join(i, j)
    return [root(i) for i in range(len(sets))], of_leader


def _packed_texts(batches: Batches) -> Batches:
    """Each text compressed on its own: texts are shuffled to their groups, most of the join's traffic."""
    packer = zstandard.ZstdCompressor()
    for batch in batches:
        texts = (t.as_buffer() if t.is_valid else None for t in batch.column("text"))
        packed = pa.array([None if t is None else packer.compress(t) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed], ["doc_id", "text"])


def _by_group(batches: Batches) -> Iterator[list[tuple]]:
    """The rows of each (leader, part) of sorted batches, with the shingle set of each row's text."""
    key, rows = None, []
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("leader", "part", "parts", "node", "text")]
        texts = pa.array([unpacker.decompress(t) for t in columns[-1]], pa.binary()).view(pa.string())
        for *fields, text, shingles in zip(*columns, shingle_sets(texts), strict=True):
            if (fields[0], fields[1]) != key:
                if rows:
                    yield rows
                key, rows = (fields[0], fields[1]), []
            # a repeated document id brings texts of other nodes along
            if set_id(shingles) == fields[3]:
                rows.append((*fields, text, shingles))
    if rows:
        yield rows


def _links(percent: int):
    """Links (u, v) inside each group; for a group of several parts also its documents' overlap with the leader."""
    def run(batches: Batches) -> Batches:
        out = []
        for rows in _by_group(batches):
            rows = list({r[3]: r for r in rows}.values())
            nodes, sets = [r[3] for r in rows], [r[5] for r in rows]
            # the least node of the whole group is in every part, so all parts measure from the same one
            leader = nodes.index(min(nodes))
            roots, common = link_sets(sets, leader, percent)
            out += [(nodes[i], nodes[r], None, None, None, None) for i, r in enumerate(roots) if i != r]
            if rows[0][2] > 1:
                union = [len(s) + len(sets[leader]) - c for s, c in zip(sets, common.tolist(), strict=True)]
                out += [(None, n, rows[0][0], 1 - c / u, len(s), r[4])
                        for n, s, c, u, r in zip(nodes, sets, common.tolist(), union, rows, strict=True)]
            if len(out) > 5000:
                yield _link_batch(out)
                out = []
        yield _link_batch(out)
    return run


LINKS = "u long, v long, leader long, far double, n long, text binary"


def _link_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.binary())
    columns = list(zip(*rows, strict=True)) or [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["u", "v", "leader", "far", "n", "text"])


def _across_parts(wide: DataFrame, percent: int, part_shingles: int) -> DataFrame:
    """Links between documents of different parts of a group, not settled by its leader.

    By the triangle inequality of the Jaccard distance, a document that links with the
    leader at distance d can link with one at distance e > 1 - percent / 100 only if
    e - d is within the limit too; all others are left out. The rest of each group is
    dealt to as many sides as tasks need, and every two sides meet in one task.
    """
    limit = 1 - percent / 100
    nearest = wide.groupBy("leader").agg(F.min(F.when(F.col("far") > limit, F.col("far"))).alias("nearest"))
    open_rows = wide.join(nearest, "leader").where(F.col("far") >= F.col("nearest") - limit - 1e-9)
    sides = open_rows.groupBy("leader").agg(F.ceil(F.sum("n") / part_shingles).alias("sides"))
    dealt = open_rows.join(sides, "leader").withColumn("side", F.pmod(F.xxhash64("v"), F.col("sides")))
    # with one side only, all its documents are compared with each other
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1))).where("sides = 1 or other != side")
    return met.select("leader", (F.least("side", "other") * F.col("sides") + F.greatest("side", "other")).alias("part"),
                      F.lit(1).alias("parts"), F.col("v").alias("node"), "text")


def jaccard_components(spark: SparkSession, documents: DataFrame, percent: int = SIMILAR_PERCENT,
                       part_shingles: int = PART_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of documents(doc_id, text).

    Two documents link when their common shingles are at least `percent` of all
    their shingles; component_id is the least doc_id that links lead to. Texts
    that are null or hold no word have no shingles and link with nothing, not
    even each other. Rows that repeat a doc_id each get a row of their own;
    other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(spark, documents.mapInArrow(_profiles, "doc_id long, set_id long, n long, shingle long, holders long"), "shingle-sets")
    sets = profiles.where("n is not null").select("doc_id", "set_id", "n")
    totals = sets.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # at most FREQUENT_SHARE times the mean set size, however many documents there are
    frequent = (profiles.where("holders is not null").groupBy("shingle").agg(F.sum("holders").alias("holders"), F.min("set_id").alias("name"))
                .where(F.col("holders") * FREQUENT_SHARE >= totals[0]).select("shingle", "name").toPandas())
    shingles = frequent["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    common = spark.sparkContext.broadcast((shingles[order], frequent["name"].to_numpy(np.int64)[order]))
    buckets = max(16, totals[1] // BUCKET_POSTINGS)
    packed = documents.mapInArrow(_prefixes(common, buckets, percent), "bucket long, shingles binary, nodes binary, sizes binary")
    shared = stored(spark, packed.groupBy("bucket").applyInArrow(_shared(percent), "node long, leader long, lists long"), "groups")

    nodes = sets.where("n > 0").groupBy("set_id", "n").agg(F.min("doc_id").alias("doc_id"))
    linkable = shared.groupBy("node").agg(F.sum("lists").alias("lists")).join(nodes.withColumnRenamed("set_id", "node"), "node") \
        .where(F.col("doc_id").isNotNull() & (F.col("lists") > F.floor(F.ceil(F.col("n") * percent / 100) / MORE_SHARED))).drop("lists")
    members = stored(spark, shared.select("node", "leader").distinct().join(linkable, "node"), "members")
    # the node that names a group need not be a member
    groups = members.groupBy("leader").agg(F.min("node").alias("first"), F.count("*").alias("size"), F.ceil(F.sum("n") / part_shingles).alias("parts")).where("size > 1")
    members = members.join(groups, "leader")
    parts = F.when(F.col("node") == F.col("first"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)) \
        .otherwise(F.array(F.pmod(F.xxhash64("node"), F.col("parts"))))
    dealt = members.select("doc_id", "leader", F.explode(parts).alias("part"), "parts", "node")
    texts = documents.where("text is not null").mapInArrow(_packed_texts, "doc_id long, text binary")
    routed = dealt.join(texts, "doc_id").select("leader", "part", "parts", "node", "text")

    def compared(rows: DataFrame) -> DataFrame:
        return rows.repartition("leader", "part").sortWithinPartitions("leader", "part").mapInArrow(_links(percent), LINKS)

    found = stored(spark, compared(routed), "links")
    links = found.where("u is not null").select("u", "v")
    wide = found.where("u is null")
    if not wide.isEmpty():
        links = links.unionByName(compared(_across_parts(wide, percent, part_shingles)).where("u is not null").select("u", "v"))

    roots = connected_components(spark, links)
    labels = nodes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    least = labels.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = labels.join(least, "root").select("set_id", "component_id")
    linked = sets.where("n > 0").join(labels, "set_id").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.unionByName(sets.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document under links of at least 75% common five-word shingles."""
    return jaccard_components(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))


def one_per_component(spark: SparkSession, documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The document of least doc_id of each component; rows equal in doc_id and text count once.

    Documents without words, and those without a doc_id, all stay."""
    kept = jaccard_components(spark, documents, percent).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    first = documents.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi").dropDuplicates(["doc_id", "text"])
    return first.unionByName(documents.where("doc_id is null"))
