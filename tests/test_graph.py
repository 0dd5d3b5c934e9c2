"""Contact clusters against a union-find over built customers, and on the landed tables."""

from __future__ import annotations

import os
import random

from ledgerloom.plans import relations


def _union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in (1, 2):
        first = {}
        for r in rows:
            if r[col] is None:
                continue
            if r[col] in first:
                a, b = find(first[r[col]]), find(r[0])
                parent[max(a, b)] = min(a, b)
            else:
                first[r[col]] = r[0]
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}


def _check(spark, rows):
    df = spark.createDataFrame(rows, "customer_id long, email string, phone_number string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in relations.contact_clusters(df).collect()}
    assert got == _union_find(rows)


def test_chains_and_nulls(spark):
    # Made-up contacts: 1-2 share an e-mail, 2-3 a phone, 3-4 an e-mail; 5 and 6 share only NULLs.
    rows = [(1, "a@x.io", "+1"), (2, "a@x.io", "+2"), (3, "c@x.io", "+2"), (4, "c@x.io", None),
            (5, None, None), (6, None, None), (7, "g@x.io", "+7"), (8, "h@x.io", "+7"),
            (9, "A@x.io", "+9")]
    _check(spark, rows)


def test_random_graphs(spark):
    rng = random.Random(7)
    for _ in range(3):
        rows = [(i, f"e{rng.randrange(40)}" if rng.random() < 0.8 else None,
                 f"p{rng.randrange(40)}" if rng.random() < 0.8 else None) for i in range(1, 120)]
        _check(spark, rows)


def test_landed_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    from ledgerloom.plans.layers import BankFlow
    customers = BankFlow(spark, data_dir).customers_scd1.select("customer_id", "email", "phone_number")
    rows = [tuple(r) for r in customers.collect()]
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in relations.shared_contact_clusters(spark, data_dir).collect()}
    assert got == _union_find(rows)
