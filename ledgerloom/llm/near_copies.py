"""Near copies of documents by MinHash with tensored bands, confirmed on their full sets.

Banding needs many table keys, each made of several minhashes. Here minhashes come in small
collections, and every pair of collections gives a key: ``COLLECTIONS`` of them make about half their
square of keys, so that far fewer minhashes are computed than keys made. Two texts share a key if they
agree in two collections; at a similarity of 0.8 this fails for about 1 pair in 20,000.

Texts with the same word runs are one set from the start. Sets that share a key form groups, in which
full sets are compared, and the links found there give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.matching import shared_key_links, similar_links
from ledgerloom.llm.words import mix, shingle_sets
from ledgerloom.operators.graph import connected_components
from ledgerloom.session import written_table

COLLECTIONS = 18
# Minhashes in a collection. A key has twice as many, which keeps less similar texts apart.
IN_COLLECTION = 3
# Members of a set that are hashed at once.
STEP = 10_000

_U = np.uint64
_random = np.random.default_rng(20240517)
_FACTORS = _random.integers(1, 2**64 - 1, COLLECTIONS * IN_COLLECTION, dtype=np.uint64) | _U(1)
_SHIFTS = _random.integers(0, 2**64 - 1, COLLECTIONS * IN_COLLECTION, dtype=np.uint64)
_LEFT, _RIGHT = np.triu_indices(COLLECTIONS, 1)


def minhashes(members: np.ndarray) -> np.ndarray:
    """All minhashes of a set of hashes, one collection after another."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(members), STEP):
        np.minimum(least, (members[at: at + STEP, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return (least >> _U(32)).astype(np.uint32)


def table_keys(signatures: np.ndarray) -> np.ndarray:
    """For each row of minhashes, a key for every pair of collections."""
    parts = signatures.astype(np.uint64).reshape(len(signatures), COLLECTIONS, IN_COLLECTION)
    collected = np.zeros(parts.shape[:2], np.uint64)
    for k in range(IN_COLLECTION):
        collected = mix(collected + parts[:, :, k] + _U(k + 1))
    pair = np.arange(len(_LEFT), dtype=np.uint64)
    return mix(mix(collected[:, _LEFT] + pair) + collected[:, _RIGHT])


def set_digest(members: np.ndarray) -> bytes:
    """128 bits that tell sets of hashes apart."""
    other = mix(members + _U(1))
    return np.array([members.sum(dtype=np.uint64) + _U(len(members)), other.sum(dtype=np.uint64)], np.uint64).tobytes()


def near_copies(docs: DataFrame, width: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents link when their sets of distinct ``width``-word runs (A-Z lower-cased) share at
    least num/den of their union, which should not be under 0.8. ``component_id`` is the smallest id
    that links reach, the document's own included; the document of that id is ``kept``. A text of
    fewer words is one run of all its words. Null or wordless texts have no runs and link with nothing.

    ``doc_id`` is an integer. Repeated rows are all returned. Of several texts under one id, those that
    no smaller id has count as one document. A row without an id joins the component of its text, but
    never names one; without such a component it is kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, hashes = [], [], []
            for members in shingle_sets(batch.column("text"), width):
                sizes.append(len(members))
                digests.append(set_digest(members) if len(members) else None)
                hashes.append(minhashes(members).tobytes() if len(members) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(hashes, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "digest", "minhashes"])

    def keys_of(batch: pa.RecordBatch):
        ids = batch.column("first").to_numpy(zero_copy_only=False).view(np.uint64)
        hashes = np.frombuffer(b"".join(batch.column("minhashes").to_pylist()), np.uint32).reshape(len(ids), -1)
        for at in range(0, len(ids), 1000):
            keys = table_keys(hashes[at: at + 1000])
            yield keys.ravel(), np.repeat(ids[at: at + 1000], keys.shape[1])

    def with_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("group"), pa.array(members, pa.binary())],
                                             ["id", "group", "members"])

    described = written_table(texts.mapInArrow(
        describe, "doc_id long, text_key long, n_shingles long, digest binary, minhashes binary"), "described")
    firsts = written_table(described.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first")), "firsts")
    found = (described["digest"] == firsts["digest"]) & (described["doc_id"] == firsts["first"])
    sets = written_table(described.join(firsts, found).select("first", "text_key", "minhashes"), "distinct-sets")

    groups = connected_components(shared_key_links(sets.select("first", "minhashes"), keys_of))
    wanted = (sets.join(groups, sets["first"] == groups["node"])
                  .select(F.col("first").alias("id"), "text_key", F.col("component").alias("group")).distinct())
    same_text = (texts["doc_id"] == wanted["id"]) & (texts["text_key"] == wanted["text_key"])
    members = written_table(texts.join(wanted, same_text).select("id", "group", "text")
                                 .mapInArrow(with_members, "id long, group long, members binary"), "members")
    linked = connected_components(similar_links(members, num, den))
    named = written_table(firsts.join(linked, firsts["first"] == linked["node"], "left")
                                .select("digest", F.coalesce("component", "first").alias("component_id")), "named")
    return (described.join(named, "digest", "left")
                     .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
                     .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
