"""Placing rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime size. The shards
take turns to claim the next free slot they prefer, so all get equally many, and adding or
removing a shard moves little more than its own share. A row's key is hashed to a slot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """For each slot the index of its shard; the order in which shards are named has no influence.

    ``slots`` must be a prime, at least the number of shards. Repeated names count once.
    """
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    names = sorted(set(shards))
    if not 0 < len(names) <= slots:
        raise ValueError("there must be at least one shard, and no more shards than slots")
    digest = [hashlib.blake2b(n.encode(), digest_size=16).digest() for n in names]
    place = [int.from_bytes(d[:8], "little") % slots for d in digest]
    step = [int.from_bytes(d[8:], "little") % (slots - 1) + 1 for d in digest]
    owner, free = np.full(slots, -1, np.int32), slots
    while free:
        for k in range(len(names)):
            while owner[place[k]] >= 0:
                place[k] = (place[k] + step[k]) % slots
            owner[place[k]] = k
            free -= 1
            if not free:
                break
    index = {n: i for i, n in reversed(list(enumerate(shards)))}
    return np.array([index[n] for n in names], np.int32)[owner]


def place_rows(df: DataFrame, keys: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with ``slot`` and ``shard`` (replaced where it has such columns).

    Rows with equal keys share a shard; a null counts as a value of its own. The table sent to the
    executors has ``slots`` rows whatever the size of ``df``.
    """
    owners = slot_owners(shards, slots)
    rows = [(i, shards[k]) for i, k in enumerate(owners.tolist())]
    lookup = df.sparkSession.createDataFrame(rows, "slot int, shard string")
    return (df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))
              .join(F.broadcast(lookup), "slot").select(*[c for c in df.columns if c not in ("slot", "shard")], "slot", "shard"))


def write_shards(df: DataFrame, keys: Sequence[str], shards: Sequence[str], path: str, slots: int = SLOTS) -> None:
    """Write ``df`` to a new folder, one subfolder per shard; slots spread each shard over tasks."""
    placed = place_rows(df, keys, shards, slots)
    placed.repartition("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)
