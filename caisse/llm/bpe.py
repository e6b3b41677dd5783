"""Byte-pair encoding with a published vocabulary, and decoding back to token text.

Merging a word takes, again and again, the adjacent pair of lowest rank, the
leftmost one on ties. Each word's pairs are the leaves of a segment tree that
keeps the least (rank, position): the root is the next merge, and a merge
changes three leaves and their ancestors. The trees of many words are rows of
one array, so that each step merges one pair in every word at once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

TOKENIZER_FILE = "word_bpe_49k.json"
CACHE_BYTES = 64 << 20
ENTRY_BYTES = 200          # what a cached chunk takes beside its text and ids
WINDOW_CHARS = 1_000_000
PIECE_CHARS = 500_000
TREE_LEAVES = 1 << 19
_NONE = np.iinfo(np.int64).max
_SPACE = regex.compile(r"\s")
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Merge table and tokens of a word-level BPE file: lower-cased words, each ending in a marked symbol."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, ids = spec["model"], dict(spec["model"]["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids |= self.special
        self.tokens = [""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token
        end = model["end_of_word_suffix"]
        self.inner = np.array([ids[c] for c in byte_symbols()])
        self.final = np.array([ids[c + end] for c in byte_symbols()])
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]])
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.rank_order = np.argsort(keys)
        self.keys, self.merged = keys[self.rank_order], pairs[:, 2]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.marks = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or a value above all ranks."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_order[at], len(self.keys))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, packed as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        sizes = np.array([len(w) for w in words])
        leaves = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        for width in np.unique(leaves).tolist():
            chosen = np.flatnonzero(leaves == width)
            step = max(1, TREE_LEAVES // width)
            for k in range(0, len(chosen), step):
                part = chosen[k : k + step].tolist()
                for i, ids in zip(part, self._merge_rows([words[i] for i in part], width), strict=True):
                    out[i] = ids
        return out

    def _merge_rows(self, words: list[bytes], width: int) -> Iterator[bytes]:
        count = len(words)
        sizes = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(count, width)
        symbols = self.inner[raw]
        symbols[np.arange(count), sizes - 1] = self.final[raw[np.arange(count), sizes - 1]]
        places = np.arange(width)
        alive = places < sizes[:, None]
        after = np.where(places + 1 < sizes[:, None], places + 1, -1)
        before = np.where(alive, places - 1, -1)

        def leaf(ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
            return np.where(ranks < len(self.keys), ranks * width + places, _NONE)

        tree = np.full((count, 2 * width), _NONE)
        tree[:, width:-1] = np.where(after[:, :-1] > 0, leaf(self.ranks(symbols[:, :-1], symbols[:, 1:]), places[:-1]), _NONE)
        for low in (width >> k for k in range(1, width.bit_length())):
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])

        def update(rows: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
            node = places + width
            tree[rows, node] = values
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            beyond = after[rows, gone]
            symbols[rows, at] = self.merged[rank]
            after[rows, at] = beyond
            alive[rows, gone] = False
            update(rows, gone, np.full(len(rows), _NONE))
            value = np.where(beyond >= 0, leaf(self.ranks(symbols[rows, at], symbols[rows, beyond]), at), _NONE)
            update(rows, at, value)
            has = beyond >= 0
            before[rows[has], beyond[has]] = at[has]
            first = before[rows, at]
            has = first >= 0
            if has.any():
                r, p = rows[has], first[has]
                update(r, p, leaf(self.ranks(symbols[r, p], symbols[r, at[has]]), p))
            rows = rows[tree[rows, 1] != _NONE]
        ids = symbols[alive].astype("<u4").tobytes()
        ends = np.cumsum(alive.sum(1)) * 4
        return (ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True))


def _chunks(text: str) -> Iterator[list[str]]:
    """The normalised text between white space, which no token crosses, for a part of the text at a time."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + PIECE_CHARS)
        end = space.start() if space else len(text)
        # letter by letter, without the special case of a word's last sigma
        part = unicodedata.normalize("NFC", text[at:end]).replace("Σ", "σ").lower()
        # str.split also splits at the four separators U+001C to U+001F, which are not white space here
        yield _SPACE.split(part) if _SEPARATORS.search(part) else part.split()
        at = end


def _encoder(shared, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, cache, cached = shared.value, {}, 0

        def learn(chunks: set[str]) -> None:
            """Encode each chunk's words, a distinct word once."""
            words = {chunk: vocabulary.words.findall(chunk) for chunk in chunks}
            distinct = list({w for found in words.values() for w in found})
            ids = dict(zip(distinct, vocabulary.merge([w.encode() for w in distinct]), strict=True))
            cache.update((chunk, b"".join([ids[w] for w in found])) for chunk, found in words.items())

        def encoded(texts: list[str]) -> Iterator[bytes]:
            parts = []
            for row, text in enumerate(texts):
                at = 0
                for mark in vocabulary.marks.finditer(text):
                    parts += [(row, chunks) for chunks in _chunks(text[at : mark.start()])]
                    parts.append((row, mark[0]))
                    at = mark.end()
                parts += [(row, chunks) for chunks in _chunks(text[at:])]
            nonlocal cached
            if cached > CACHE_BYTES:
                cache.clear()
                cached = 0
            new = {c for _, chunks in parts if isinstance(chunks, list) for c in chunks if c not in cache}
            learn(new)
            cached += sum(len(c) + len(cache[c]) + ENTRY_BYTES for c in new)
            out: list[list[bytes]] = [[] for _ in texts]
            for row, chunks in parts:
                out[row].append(b"".join(map(cache.__getitem__, chunks)) if isinstance(chunks, list)
                                else vocabulary.special[chunks].to_bytes(4, "little"))
            return map(b"".join, out)

        for batch in batches:
            done, waiting, size = 0, [], 0
            for row, text in enumerate(batch.column(column), 1):
                waiting.append(text.as_py() or "")
                size += len(waiting[-1])
                if size > WINDOW_CHARS or row == batch.num_rows:
                    rows = batch.slice(done, row - done)
                    yield rows.append_column("token_ids", pa.array(encoded(waiting), pa.binary()))
                    done, waiting, size = row, [], 0
    return run


def _decoder(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value.tokens
        for batch in batches:
            texts = [" ".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])
    return run


def _vocabulary(spark: SparkSession, tokenizer: str | None):
    """The vocabulary, read once and sent to the tasks; by default the file in the folder TOKENIZER_DIR."""
    return spark.sparkContext.broadcast(Vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def _with(frame: DataFrame, *added: tuple[str, DataType]) -> StructType:
    return StructType([*frame.schema.fields, *[StructField(name, kind) for name, kind in added]])


def encode(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None, column: str = "text") -> DataFrame:
    """Add token_ids: the ids of the whole text as packed little-endian unsigned 32-bit integers.

    A null or blank text has no ids. The strings of special tokens become those
    tokens wherever they occur in a text.
    """
    added = documents.drop("token_ids")
    return added.mapInArrow(_encoder(_vocabulary(spark, tokenizer), column), _with(added, ("token_ids", BinaryType())))


def decode(spark: SparkSession, encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add decoded: the tokens of token_ids with single spaces between, special tokens included."""
    added = encoded.drop("decoded")
    return added.mapInArrow(_decoder(_vocabulary(spark, tokenizer)), _with(added, ("decoded", StringType())))


def encode_and_decode(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None, column: str = "text") -> DataFrame:
    """The documents with token_ids and decoded in place of their text, in one step."""
    vocabulary = _vocabulary(spark, tokenizer)
    encoder, decoder = _encoder(vocabulary, column), _decoder(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decoder(batch.drop_columns([column]) for batch in encoder(batches))

    documents = documents.drop("token_ids", "decoded")
    return documents.mapInArrow(run, _with(documents.drop(column), ("token_ids", BinaryType()), ("decoded", StringType())))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, id digest and decoded-text digest of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_and_decode(spark, documents)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"))
