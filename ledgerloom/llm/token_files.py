"""Token ids as files of Huffman codes that can be read from many points.

Code lengths come from the counts of all ids and are limited to ``MOST_BITS``, or to as many bits as it
takes to tell more ids apart, so one table lookup decodes an id. Codes are canonical: the lengths alone restore them. A file row is a block of whole
documents in id order; within a block the bit offset of every ``STEP``-th id is kept, and the
stretches between are decoded side by side.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.pieces import pieces_without_spaces
from ledgerloom.llm.token_ids import encode_texts, pack, unpack
from ledgerloom.session import written_table

MOST_BITS, STEP, BLOCK_IDS = 16, 1024, 1_000_000
# Bytes of text that are cut into word pieces at once.
BLOCK_BYTES = 4_000_000


def packed_with_end(end_id: int) -> Callable[[bytes], bytes]:
    """Puts ``end_id`` after a document's ids and packs them, which ``write_tokens`` does otherwise."""
    return lambda ids: pack(np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype("<u4"))


def encode_words(docs: DataFrame, vocabulary: str, finish: Callable[[bytes], bytes] | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every text under a lower-casing word-piece vocabulary, given as JSON text.

    ``finish`` may change each document's ids before they leave the task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare(texts: pa.Array) -> pa.Array:
        composed = pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())
        return pc.replace_substring(pc.ascii_lower(composed), "\u0130", "i\u0307")

    def encoder():
        from tokenizers import Tokenizer

        own = Tokenizer.from_str(shared.value)
        own.encode_special_tokens = True
        last = np.zeros(own.get_vocab_size(), bool)
        last[[i for t, i in own.get_vocab().items() if t.endswith("</w>")]] = True

        def encode(pieces: list[str]) -> list[list[int]]:
            out = []
            groups = [pieces[k:k + 500] for k in range(0, len(pieces), 500)]
            for group, found in zip(groups, (own.encode(" ".join(g), add_special_tokens=False).ids for g in groups)):
                ends = (np.flatnonzero(last[found]) + 1).tolist()
                if len(ends) == len(group):
                    out += [found[i:j] for i, j in zip([0, *ends], ends)]
                else:
                    out += [own.encode(p, add_special_tokens=False).ids for p in group]
            return out

        return encode

    return encode_texts(docs, encoder, pieces_without_spaces, prepare, finish=finish, block_bytes=BLOCK_BYTES)


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """The best code length of each symbol, at most ``most`` bits; 0 for symbols that don't occur.

    More than ``2 ** most`` symbols get the bits that it takes to tell them apart.
    """
    used = np.flatnonzero(counts)
    most = max(most, (len(used) - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    weights = counts[used].astype(np.float64)
    row, single = weights, []
    for _ in range(most):  # at each level symbols compete with pairs of the level before
        single.append(np.ones(len(row), bool) if not single else is_symbol)
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((weights, pairs))
        order = np.argsort(both, kind="stable")
        row, is_symbol = both[order], order < len(weights)
    take = 2 * len(used) - 2
    for level in reversed(single):
        symbols = int(level[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    codes, code, before = np.zeros(len(lengths), np.int64), 0, 0
    for size in range(1, int(lengths.max(initial=0)) + 1):
        own = np.flatnonzero(lengths == size)
        code <<= size - before
        codes[own] = code + np.arange(len(own))
        code, before = code + len(own), size
    return codes


def _window(lengths: np.ndarray) -> tuple[int, int]:
    """The bits of the longest code, and the bytes that hold it from any bit on."""
    most = max(1, int(lengths.max(initial=0)))
    return most, (most + 14) // 8


def to_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of all ids joined, and the bit offset of every ``STEP``-th id."""
    width = _window(lengths)[1]
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    value = codes[ids] << (8 * width - size - (at & 7))
    n = (int(size.sum()) + 7) // 8
    out = sum(np.bincount((at >> 3) + k, (value >> (8 * (width - 1 - k))) & 255, n + width) for k in range(width))
    return out.astype(np.uint8)[:n].tobytes(), at[::STEP]


def from_bits(bits: bytes, offsets: np.ndarray, n: int, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The n ids of a block, all stretches at once."""
    most, width = _window(lengths)
    symbol, size = np.zeros(1 << most, np.uint32), np.ones(1 << most, np.int64)
    used = np.flatnonzero(lengths)
    used = used[np.argsort(codes[used] << (most - lengths[used].astype(np.int64)))]
    spread = np.repeat(used, 1 << (most - lengths[used].astype(np.int64)))
    symbol[: len(spread)], size[: len(spread)] = spread, lengths[spread]
    data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.int64)
    out, at = np.zeros((STEP, len(offsets)), np.uint32), offsets.astype(np.int64).copy()
    for k in range(min(STEP, n)):
        byte = np.minimum(at >> 3, len(data) - width)
        seen = data[byte]
        for more in range(1, width):
            seen = seen << 8 | data[byte + more]
        seen = seen >> (8 * width - most - (at & 7)) & ((1 << most) - 1)
        out[k] = symbol[seen]
        at += size[seen]
    return out.T.reshape(-1)[:n]


def write_tokens(encoded: DataFrame, path: str, end_id: int | None) -> None:
    """Write ``doc_id`` and ``ids`` to a new folder in ascending doc_id order, ``end_id`` after each document.

    Without ``end_id`` the ids must come from ``packed_with_end``, which saves a pass through Python.
    Null doc_ids come first; documents with one id stand in any order. An empty table gives empty files.
    """
    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finish = packed_with_end(end_id)
        for batch in batches:
            ids = [finish(x) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            packed = batch.column("ids").to_pylist()
            for k in range(0, len(packed), 1000):
                own = np.bincount(np.concatenate([unpack(x, np.uint32) for x in packed[k: k + 1000]]))
                if len(own) > len(total):
                    total = np.pad(total, (0, len(own) - len(total)))
                total[: len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": used, "n": total[used]})

    packed = encoded.select("doc_id", "ids") if end_id is None else encoded.mapInArrow(shrink, "doc_id long, ids binary")
    held = written_table(packed, "token-ids")
    # One row per id of the vocabulary.
    counts = held.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    total[counts["id"].to_numpy(np.int64)] = counts["n"]
    lengths = code_lengths(total)
    codes = canonical_codes(lengths)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block():
            bits, offsets = to_bits(np.concatenate(ids), lengths, codes)
            return pa.RecordBatch.from_pydict({
                "first": pa.array([docs[0]], pa.int64()), "block": pa.array([number], pa.int64()), "docs": pa.array([docs], pa.list_(pa.int64())),
                "sizes": pa.array([[len(i) for i in ids]], pa.list_(pa.int64())), "bits": [bits], "offsets": [pack(offsets)]})

        docs, ids, number, size = [], [], 0, 0
        for batch in batches:
            for doc, x in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                docs.append(doc)
                ids.append(unpack(x, np.uint32))
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    docs, ids, number, size = [], [], number + 1, 0
        if docs:
            yield block()

    files = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (held.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
         .mapInArrow(blocks, "first long, block long, docs array<long>, sizes array<long>, bits binary, offsets binary")
         .withColumn("file", F.spark_partition_id()).write.parquet(f"{path}/blocks"))
    encoded.sparkSession.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{path}/code")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before) and ``ids`` of every document in the files."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()["lengths"], np.uint8)
    codes = canonical_codes(lengths)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One small row per file, then per block of a file.
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = written_table(blocks.select("file", "block", size.alias("n")), "block-sizes")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.groupBy("file").agg(F.sum("n").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.join(files, "file").select("file", "block", (F.col("base") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = np.array(row["sizes"], np.int64)
                raw = from_bits(row["bits"], unpack(row["offsets"], np.int64), int(size.sum()), lengths, codes).astype("<u4").tobytes()
                end = np.cumsum(size)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["docs"], pa.int64()), "start": end - size + row["start"],
                    "ids": pa.array([raw[4 * (e - n): 4 * e] for e, n in zip(end.tolist(), size.tolist())], pa.binary())})

    return (blocks.join(written_table(starts, "block-starts"), ["file", "block"])
                  .select("docs", "sizes", "bits", "offsets", "start").mapInArrow(decode, "doc_id long, start long, ids binary"))
