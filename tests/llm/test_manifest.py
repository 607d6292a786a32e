"""Merkle proofs against a tree built row by row."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tarmac.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and for each leaf the digests it meets on its way up with their side."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            other = at ^ 1
            proofs[i].append((nodes[other] if other < len(nodes) else "", at % 2 == 1))
            place[i] = at // 2
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def expected_proofs(rows):
    parts = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(),
                                         r[0] is not None, r[0] or 0, leaf(*r))):
        parts.setdefault(r[1], []).append(r)
    subroots, inner = {}, []
    for part, members in parts.items():
        subroots[part], proofs = tree([leaf(*r) for r in members])
        inner += list(zip(members, proofs))
    root, outer = tree(list(subroots.values()))
    outer = dict(zip(subroots, outer))
    return sorted(((r[0], leaf(*r), subroots[r[1]], root, tuple(p + outer[r[1]])) for r, p in inner),
                  key=repr)


def made_up_rows():
    """Parts of 1 to 700 rows, names that only sort right as bytes, nulls and copies."""
    rows = [(i, "big", f"text {i}") for i in range(700)]
    rows += [(i, "é", "") for i in range(257)] + [(i, "z", None) for i in range(3)]
    rows += [(1, None, "no part"), (None, "z", "no id"), (None, "z", "no id"), (7, "", "x" * 50_000)]
    return rows + [(2, "z", "same id"), (2, "z", "same id")]


def prove(spark, rows):
    df = spark.createDataFrame([(*r, "row") for r in rows],
                               "id long, lang string, text string, leaf string").repartition(3)
    return manifest.prove(df, manifest.row_digest("id", "lang", "text"), order="id", part="lang",
                          keep=["id"])


def test_proofs_equal_a_plain_tree(spark):
    rows = made_up_rows()
    got = prove(spark, rows).collect()
    assert sorted(((r.id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.steps))) for r in got),
                  key=repr) == expected_proofs(rows)


def test_a_changed_row_leads_to_another_root(spark):
    found = prove(spark, made_up_rows()).select(
        "root", manifest.fold(F.col("leaf"), F.col("steps")).alias("same"),
        manifest.fold(F.lit(leaf(1, "z", "forged")), F.col("steps")).alias("forged"))
    assert found.where("same != root or forged = root").count() == 0


def test_one_row_and_none(spark):
    one = prove(spark, [(1, "a", "x")]).collect()
    assert [(r.leaf, r.subroot, r.root, r.steps) for r in one] == [(leaf(1, "a", "x"),) * 3 + ([],)]
    assert prove(spark, []).collect() == []
