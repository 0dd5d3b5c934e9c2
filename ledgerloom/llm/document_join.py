"""Documents whose word n-grams overlap, joined by parity sketches and checked exactly.

The distinct n-grams of a text are dealt by hash to the pieces of a sketch, and each piece keeps
the XOR of what it got. An n-gram that only one of two texts has changes one piece, so the number
of differing pieces never exceeds the number of n-grams they don't share. For a given similarity
that number is limited, which leaves enough equal pieces for a pigeonhole argument: with all
pieces in one fixed order, two similar texts share one among the first few of each. Only these
few are joined. The number of pieces depends on the size band of a text; a text near the upper
end of its band is also sketched for the next one.

Texts with the same n-grams are one set from the start. Sets that share a piece form groups, the
groups are compared exactly, and the links found there give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.collocations import KeyFilter
from ledgerloom.llm.matching import shared_key_links, similar_links
from ledgerloom.llm.words import mix, shingle_sets
from ledgerloom.operators.graph import connected_components
from ledgerloom.session import written_table

_U = np.uint64


def set_id(members: np.ndarray) -> int:
    """One 64-bit value for a set of hashes."""
    both = np.array([members.sum(dtype=np.uint64), np.bitwise_xor.reduce(members)], np.uint64)
    return int(mix(mix(both[:1]) + both[1:] + _U(len(members)))[0].view(np.int64))


def sketch_keys(members: np.ndarray, num: int, den: int) -> np.ndarray:
    """The keys of which two sets with ``den * shared >= num * union`` have one in common.

    ``members`` are sorted distinct hashes. Sets too small to be similar to any other set have none.
    """
    n = len(members)
    need = (den - num) * n // num + 1
    if need < 2:
        return members[:0]
    keys, band = [], n.bit_length() - 1
    for b in [band, band + 1] if n * den >= num * 2 ** (band + 1) else [band]:
        pieces = 3 * 2 ** b // 4 + 2
        piece = ((members >> _U(32)) * _U(pieces)) >> _U(32)
        start = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
        parity = np.bitwise_xor.reduceat(members, start)
        count = np.minimum(np.diff(np.append(start, n)), 254).astype(np.uint64)
        content = mix(parity + piece[start] * _U(0x9E3779B97F4A7C15) + _U(b))
        order = ((_U(254) - count) << _U(56)) | (content >> _U(8))
        if len(order) < need:  # empty pieces come last in the order, by their number
            empty = np.setdiff1d(np.arange(pieces, dtype=np.uint64), piece[start])[: need - len(order)]
            order = np.concatenate((order, (_U(255) << _U(56)) | (_U(b) << _U(48)) | empty))
        elif len(order) > need:
            order = np.partition(order, need - 1)[:need]
        keys.append(mix(order))
    return np.concatenate(keys)


def join_similar(docs: DataFrame, width: int = 5, num: int = 80, den: int = 100,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of distinct ``width``-word runs (A-Z lower-cased) share at
    least num/den of their union; ``component_id`` is the smallest id that links reach, the
    document's own included. A text of fewer words is one run of all its words. Null or wordless
    texts have no runs, link with nothing and keep their own id. Repeated rows are all returned.
    Null ids never name a component unless all ids in it are null. Other columns are ignored.
    """
    return similar_rows(docs, width, num, den, id_col, text_col).drop("row")


def similar_rows(docs: DataFrame, width: int = 5, num: int = 80, den: int = 100,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``join_similar`` with ``row``, the ``xxhash64`` of id and text, for ids that several texts have."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"))
    kind = dict(texts.dtypes)["doc_id"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array([n for n, _ in sets], pa.int64()),
                 pa.array([s for _, s in sets], pa.int64())], ["doc_id", "row", "n_shingles", "set"])

    def keys_of(batch: pa.RecordBatch):
        for members in shingle_sets(batch.column("text"), width):
            keys = sketch_keys(members, num, den)
            if len(keys):
                yield keys, np.full(len(keys), set_id(members), np.int64).view(np.uint64)

    def with_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("group"), pa.array(members, pa.binary())],
                                             ["id", "group", "members"])

    described = written_table(texts.mapInArrow(describe, f"doc_id {kind}, row long, n_shingles long, set long"), "described")
    groups = connected_components(shared_key_links(texts.select("text"), keys_of))
    known = written_table(described.filter("set is not null").groupBy("set")
                                   .agg(F.min("row").alias("row"), F.min("doc_id").alias("first")), "sets")
    wanted = written_table(groups.join(known, groups["node"] == known["set"])
                                 .select("row", F.col("set").alias("id"), F.col("component").alias("group")), "wanted")
    chosen = KeyFilter(wanted.select(F.col("row").alias("key")))

    def likely_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(chosen.has(batch.column("row").to_numpy().view(np.uint64))))

    # Most texts are in no group; they are left out before the join moves them.
    candidates = texts.select("row", "text").mapInArrow(likely_wanted, "row long, text string")
    sets = written_table(candidates.join(wanted, "row").dropDuplicates(["row"]).select("id", "group", "text")
                              .mapInArrow(with_members, "id long, group long, members binary"), "members")
    linked = connected_components(similar_links(sets, num, den))
    placed = written_table(known.join(linked, known["set"] == linked["node"], "left")
                                .select("set", "first", F.coalesce("component", "set").alias("component")), "placed")
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = written_table(placed.join(smallest, "component").select("set", "component_id"), "named")
    return (described.join(named, "set", "left")
                     .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row"))
