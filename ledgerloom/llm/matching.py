"""Finding similar sets among very many: shared keys first, exact comparison afterwards.

``shared_key_links`` takes keys that similar sets have in common with their owners and links the
owners of equal keys. Keys travel packed in arrays; each task first links the owners it has itself
and passes one owner per key on, so a key that a third of all owners share costs one entry per task.

``similar_links`` compares the members of linked groups exactly, in tiles of bounded size, and
returns just enough links to connect everything that similar pairs connect. No step lists the
pairs of a group. Crowded groups, which common phrases hold together, are first split by the rarest
members of their sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.graph import connected_components
from ledgerloom.session import written_table

# Keys held by a task before they are sorted and sent.
KEYS_HELD = 2_000_000
# Sets on each side of a tile, and the width of the count vectors that bound their overlap.
TILE = 1000
COLUMNS = 4096


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to one node of its component: at most one per node."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        before = label.copy()
        np.minimum.at(label, label[x], low)
        np.minimum.at(label, label[y], low)
        while (label != label[label]).any():
            label = label[label]
        if (label == before).all():
            break
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _owners_of_equal_keys(keys: np.ndarray, owners: np.ndarray):
    """Sort by key; the first owner of each key, and links of the other owners to it."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    first = owners[np.flatnonzero(new)[np.cumsum(new) - 1]]
    other = owners != first
    return keys[new], owners[new], spanning_links(owners[other], first[other])


def shared_key_links(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Links ``a``, ``b`` that connect all owners with an equal key.

    ``keys_of`` turns a record batch of ``rows`` into pairs of equally long uint64 arrays, keys
    and owners.
    """
    parts = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("part", pa.int32()), ("linked", pa.bool_()), ("x", pa.binary()), ("y", pa.binary())])

    def packed(keys, owners):
        keys, owners, (a, b) = _owners_of_equal_keys(np.concatenate(keys), np.concatenate(owners))
        cuts = np.searchsorted(keys, (np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)))
        cuts = [0, *cuts.tolist(), len(keys)]
        out = [(p, False, keys[i:j].tobytes(), owners[i:j].tobytes())
               for p, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
        if len(a):
            out.append((int(a[0] % np.uint64(parts)), True, a.tobytes(), b.tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners, held = [], [], 0
        for batch in batches:
            for k, o in keys_of(batch):
                if len(k):
                    keys.append(k)
                    owners.append(o)
                    held += len(k)
                if held >= KEYS_HELD:
                    yield packed(keys, owners)
                    keys, owners, held = [], [], 0
        if held:
            yield packed(keys, owners)

    def meet(pdf: pd.DataFrame) -> pd.DataFrame:
        whole = lambda c, linked: np.frombuffer(b"".join(pdf.loc[pdf["linked"] == linked, c]), np.uint64)
        _, _, (a, b) = _owners_of_equal_keys(whole("x", False), whole("y", False))
        a, b = spanning_links(np.concatenate((a, whole("x", True))), np.concatenate((b, whole("y", True))))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    sent = rows.mapInArrow(send, "part int, linked boolean, x binary, y binary")
    return sent.groupBy("part").applyInPandas(meet, "a long, b long")


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted arrays of distinct values share."""
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def linked_in_tile(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, num: int, den: int) -> list[tuple[int, int]]:
    """Pairs of a left and a right set with ``den * shared >= num * union`` that connect all such pairs.

    Counting hashed members gives an upper bound of each overlap by one matrix product; pairs
    within the bound are compared exactly, the most similar first, unless already connected.
    """
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    column = (np.concatenate(sets) % np.uint64(COLUMNS)).astype(np.int64)
    counts = np.bincount(row * COLUMNS + column, minlength=len(sets) * COLUMNS).astype(np.float32).reshape(len(sets), -1)
    bound = counts[left] @ counts[right].T
    a, b = size[left][:, None], size[right][None, :]
    bound = np.minimum(bound, np.minimum(a, b))
    close = (num + den) * bound.astype(np.float64) >= num * (a + b)
    x, y = np.nonzero(close)
    rank = np.argsort(-(bound[x, y] / (a[x, 0] + b[0, y])), kind="stable")
    x, y = left[x[rank]], right[y[rank]]
    keep = x != y
    x, y = x[keep], y[keep]
    group, found, step = np.arange(len(sets)), [], 256
    while len(x):
        for i, j in zip(x[:step].tolist(), y[:step].tolist()):
            if group[i] != group[j]:
                shared = overlap(sets[i], sets[j])
                if den * shared >= num * (size[i] + size[j] - shared):
                    group[group == group[j]] = group[i]
                    found.append((i, j))
        apart = group[x[step:]] != group[y[step:]]
        x, y = x[step:][apart], y[step:][apart]
        step *= 2
    return found


def split_by_rare_members(sets: DataFrame, num: int, den: int) -> DataFrame:
    """The ``sets`` that may have a similar one in their group, in smaller groups that hold all similar pairs.

    Order the members of a group's sets from the rarest to the most common. Of a set of n members a
    similar one has at least ``num * n / den``, so one of the first ``n - num * n / den + 1`` of each is
    the same. Only sets with such a member in common stay together.
    """
    marked = sets.withColumn("node", F.xxhash64("id", "members"))

    def members_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                members = part.column("members").to_pylist()
                n = np.array([len(m) // 8 for m in members])
                repeated = [np.repeat(v, n) for v in (part.column("node").to_numpy(), part.column("group").to_numpy(), -(-num * n // den))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, repeated), pa.array(np.frombuffer(b"".join(members), np.int64))],
                                                 ["node", "group", "least", "member"])

    members = marked.select("node", "group", "members").mapInArrow(members_of, "node long, group long, least long, member long")
    owners = Window.partitionBy("group", "member")
    shared = members.withColumn("owners", F.count(F.lit(1)).over(owners)).filter("owners > 1")
    # Members that no other set has come first in the order, so only the number of the others matters.
    place = F.dense_rank().over(Window.partitionBy("node").orderBy("owners", "member"))
    first = (shared.withColumn("place", place).withColumn("last", F.max("place").over(Window.partitionBy("node")))
                   .filter("place <= last - least + 1"))
    links = first.select(F.col("node").alias("a"), F.min("node").over(owners).alias("b")).filter("a <> b")
    groups = connected_components(links)
    return marked.join(groups, "node").select("id", F.col("component").alias("group"), "members")


def _compared(tiles: DataFrame, num: int, den: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar sets of blocks ``i`` and ``j`` of each tile; ``own`` is a set's block."""
    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        members = [np.frombuffer(m, np.uint64) for m in pdf["members"]]
        own, i, j = pdf["own"].to_numpy(), pdf["i"].iloc[0], pdf["j"].iloc[0]
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        pairs = linked_in_tile(members, left, right, num, den) if len(left) and len(right) else []
        ids = pdf["id"].to_numpy()
        return pd.DataFrame({"a": [ids[x] for x, _ in pairs], "b": [ids[y] for _, y in pairs]}, dtype="int64")

    return tiles.groupBy("blocks", "place", "i", "j").applyInPandas(compare, "a long, b long")


def links_within_random_blocks(sets: DataFrame, sizes: DataFrame, num: int, den: int) -> DataFrame:
    """Links found when each group is dealt twice at random into blocks of about ``TILE`` sets.

    Copies of one text are all connected by them, with two comparisons of each set's block.
    """
    own = F.pmod(F.xxhash64("id", "deal"), F.ceil(F.col("size") / TILE)).cast("int")
    dealt = (sets.join(sizes, "group").withColumn("deal", F.explode(F.array(F.lit(1), F.lit(2)))).withColumn("own", own)
                 .select(F.col("deal").alias("blocks"), F.col("group").alias("place"), F.col("own").alias("i"), F.col("own").alias("j"),
                         "own", "id", "members"))
    return _compared(dealt, num, den)


def outside_main_component(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The ``id`` and ``group`` of sets that ``links`` don't connect with the largest component of their group."""
    placed = written_table(sets.select("id", "group").join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
                               .select("id", "group", F.coalesce("component", "id").alias("component")), "placed-sets")
    main = (placed.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("group").agg(F.max(F.struct("n", "component"))["component"].alias("main")))
    return placed.join(main, "group").filter("component <> main").select("id", "group")


def similar_links(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Links ``a``, ``b`` between sets of a group whose similarity is at least num / den.

    ``sets`` has distinct ``id``, ``group`` and ``members`` (sorted uint64 values as bytes), and
    should be read from a written table. Small groups share tiles. In a group of more than ``TILE``
    sets, random blocks first connect what is similar to many others. Only sets outside the largest
    component found are then compared with all sets of the group, which is split by rare members before;
    if a part is still as large, it is cut into blocks, and two blocks meet in a tile of their own.
    """
    sizes = written_table(sets.groupBy("group").agg(F.count(F.lit(1)).alias("size")), "group-sizes")
    crowded = sizes.filter(F.col("size") > TILE)
    found = None
    small = sets.select("id", "group", "members", F.lit(True).alias("apart"))
    if not crowded.isEmpty():
        many = sets.join(crowded.select("group"), "group", "left_semi")
        found = written_table(links_within_random_blocks(many, crowded, num, den), "block-links")
        apart = written_table(outside_main_component(many, found), "sets-apart")
        split = split_by_rare_members(many.join(apart.select("group").distinct(), "group", "left_semi"), num, den)
        marked = split.join(apart.select("id", F.lit(True).alias("apart")), "id", "left").withColumn("apart", F.coalesce("apart", F.lit(False)))
        small = small.join(crowded, "group", "left_anti").select("id", "group", "members", "apart").unionByName(
            written_table(marked.select("id", "group", "members", "apart"), "split-groups"))
    sizes = written_table(small.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.count_if("apart").alias("n_apart"))
                               .filter("n_apart > 0"), "part-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    bins = 1 + 2 * total // TILE
    # Blocks of sets apart come first; the others only meet those.
    first = F.ceil(F.col("n_apart") / TILE).cast("int")
    rest = F.ceil((F.col("size") - F.col("n_apart")) / TILE).cast("int")
    whole = F.col("size") <= TILE
    own = F.when(F.col("apart"), F.pmod(F.xxhash64("id"), F.col("first"))).otherwise(F.col("first") + F.pmod(F.xxhash64("id"), F.col("rest")))
    tiles = (small.join(sizes, "group")
                  .withColumns({"first": F.when(whole, 1).otherwise(first), "rest": F.when(whole, 0).otherwise(rest)})
                  .withColumn("blocks", F.col("first") + F.col("rest"))
                  .withColumn("place", F.when(whole, F.pmod(F.xxhash64("group"), F.lit(bins))).otherwise(F.col("group")))
                  .withColumn("own", F.when(whole, 0).otherwise(own).cast("int"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(F.col("apart"), F.col("blocks")).otherwise(F.col("first")) - 1)))
                  .select("blocks", "place", F.least("own", "other").alias("i"),
                          F.greatest("own", "other").alias("j"), "own", "id", "members"))
    links = _compared(tiles, num, den)
    return links if found is None else links.unionByName(found).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
