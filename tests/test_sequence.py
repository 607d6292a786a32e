"""Arrival positions, running maxima and prefix top-k against plain Python."""

from __future__ import annotations

import random

import pytest

from tarmac.operators.sequence import (arrival_sequence, prefix_top_k_entrants,
                                       prior_running_max, snapshot_members)


def _rows(n, seed):
    rnd = random.Random(seed)
    # Made-up arrivals: few distinct timestamps and prices, so ties are common.
    return [(rnd.randint(0, 40), rnd.randint(0, 2), i, float(rnd.randint(0, 30))) for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_arrival_sequence_and_running_max(spark, seed):
    rows = _rows(700, seed)
    df = spark.createDataFrame(rows, "t int, p int, o int, price double")
    got = {(r.t, r.p, r.o): r.seq for r in arrival_sequence(df, ["t", "p", "o"], partitions=5).collect()}
    order = sorted(rows, key=lambda r: r[:3])
    assert got == {r[:3]: i + 1 for i, r in enumerate(order)}
    seen = {(r.t, r.p, r.o): r.seen
            for r in prior_running_max(df, ["t", "p", "o"], "price", "seen", partitions=5).collect()}
    best = None
    for r in order:
        assert seen[r[:3]] == best
        best = r[3] if best is None else max(best, r[3])


@pytest.mark.parametrize("block_rows,rising", [(40, False), (64, True), (10_000, False)])
def test_prefix_top_k_over_blocks(spark, block_rows, rising):
    k = 5
    scores = [(i + 1, float(i) if rising else r[3]) for i, r in enumerate(_rows(1500, 7))]
    df = spark.createDataFrame(scores, "seq long, score double")
    entrants = prefix_top_k_entrants(df, k, len(scores), block_rows=block_rows)
    by_snap = {}
    for m in snapshot_members(entrants, 101, 91).collect():
        by_snap.setdefault(m.snapshot, []).append(m.seq)
    for n in range(101, len(scores) + 1, 91):
        prefix = sorted((-s, q) for q, s in scores[:n])[:k]
        assert sorted(by_snap.pop(n)) == sorted(q for _, q in prefix)
    assert not by_snap
