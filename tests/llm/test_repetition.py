"""Removal of repeated passages, quality figures and near duplicates against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm.byte_repeats import remove_repeated_bytes
from tarmac.llm.near_duplicates import (Region, Similarity, near_duplicate_groups, set_parts,
                                        without_near_duplicates)
from tarmac.llm.packed import chunks
from tarmac.llm.phrase_repeats import remove_repeated_phrases
from tarmac.llm.quality_rules import FIGURES, Rules, judge, measure
from tarmac.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int, n: int = 60) -> list[str | None]:
    """Random words with shared passages, runs, copies and odd texts, made for the test."""
    rng = random.Random(seed)
    words = lambda k: [rng.choice("the of and ré ß x y z alpha beta".split()) + str(rng.randint(0, 30))
                       for _ in range(k)]
    shared = [words(40), words(25), ["a"] * 60, ["ab", "c"] * 30]
    texts: list[str | None] = [None, "", " \n\t", "word", "a" * 500, "a" * 700, "漢" * 150]
    for _ in range(n):
        w = words(rng.randint(0, 60))
        for _ in range(rng.randint(0, 2)):
            p = rng.choice(shared)
            i = rng.randint(0, len(w))
            w[i:i] = p[rng.randint(0, 5):]
        texts.append(rng.choice([" ", "\n"]).join(w))
    texts += rng.sample(texts[7:], 8)
    return texts


def frame(spark, texts, ids=None, files=3):
    """A stored table in several files, with a column named like an operator's own."""
    ids = ids or list(range(len(texts)))
    path = work_dir(spark, "test-texts")
    (spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)],
                           "doc_id long, text string, kept string")
     .repartition(files).write.parquet(path))
    return spark.read.parquet(path)


def kept_by_brute_force(texts, split, width):
    seen, out = set(), []
    for t in texts:
        units = split(t or "")
        gone = [False] * len(units)
        for p in range(len(units) - width + 1):
            window = tuple(units[p:p + width])
            if window in seen:
                gone[p:p + width] = [True] * width
            seen.add(window)
        out.append([u for u, g in zip(units, gone) if not g])
    return out


@pytest.mark.parametrize("width", [24, 100])
def test_repeated_bytes_go(spark, width):
    texts = made_up_texts(width)
    got = {r.doc_id: r for r in remove_repeated_bytes(frame(spark, texts), width).collect()}
    want = kept_by_brute_force(texts, lambda t: list(t.encode()), width)
    for i, kept in enumerate(want):
        assert bytes(got[i].kept) == bytes(kept)
        assert got[i].n_bytes - got[i].n_removed == len(kept)


@pytest.mark.parametrize("width", [15, 20])
def test_repeated_phrases_go(spark, width):
    texts = made_up_texts(width)
    got = {r.doc_id: r for r in remove_repeated_phrases(frame(spark, texts), width).collect()}
    for i, kept in enumerate(kept_by_brute_force(texts, WORD.findall, width)):
        assert got[i].kept == " ".join(kept)
    with pytest.raises(ValueError):
        remove_repeated_phrases(frame(spark, texts), 10)


def test_repeated_ids_and_empty_tables(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = frame(spark, [passage] * 3, [None, 5, 5], files=1)
    assert sorted(r.n_removed for r in remove_repeated_phrases(rows).collect()) == [0, 40, 40]
    assert sorted(r.n_removed for r in remove_repeated_bytes(rows).collect())[0] == 0
    none = frame(spark, ["x"]).where("false")
    for op in (remove_repeated_bytes, remove_repeated_phrases, near_duplicate_groups, judge,
               without_near_duplicates):
        assert op(none).count() == 0


def test_quality_figures(spark):
    texts = made_up_texts(5, 200)
    parts = [measure(c, Rules()) for c in chunks(pa.array(texts), 3000)]
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        windows = Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7))
        repeated = {k for j in range(len(w) - 7) if windows[tuple(w[j:j + 8])] > 1
                    for k in range(j, j + 8)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        got = [int(np.concatenate([p[k] for p in parts])[i]) for k in FIGURES[:5]]
        assert got == [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")),
                       len(lines) - len(set(lines)), len(repeated)]
    by_id = {r.doc_id: r for r in judge(frame(spark, texts)).collect()}
    assert not by_id[0].kept and by_id[0].base_failed and by_id[0].n_words == 0


def ngram_set(text, n):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def groups_by_brute_force(texts, like):
    sets = [ngram_set(t, like.words) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= like.percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return sets, group


def near_copies(seed):
    """Texts with single words changed, so that links form chains; made for the test."""
    rng = random.Random(seed)
    texts = made_up_texts(seed, 20)
    for size in (6, 12, 40, 200):
        base = [f"w{rng.randint(0, 10**6)}" for _ in range(size)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                copy[rng.randrange(size)] = f"v{rng.randint(0, 10**6)}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("like", [Similarity(), Similarity(words=4, percent=85)])
def test_near_duplicate_groups(spark, like):
    texts = near_copies(like.percent)
    sets, group = groups_by_brute_force(texts, like)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicate_groups(frame(spark, texts), like).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    left = {r.doc_id for r in without_near_duplicates(frame(spark, texts), like).collect()}
    assert left == {i for i in range(len(texts)) if group[i] == i}


def test_pivots_split_a_region_without_losing_links(monkeypatch):
    from tarmac.llm import near_duplicates as nd
    monkeypatch.setattr(nd, "DENSE_TEXTS", 10)
    like = Similarity()
    texts = [t for t in near_copies(1) if WORD.search(t or "")]
    sets, group = groups_by_brute_force(texts, like)
    names = {g: i for i, g in enumerate(sorted(set().union(*sets)))}
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    prints = np.array([names[g] for s in sets for g in sorted(s)])
    region = Region(text, prints, len(sets), like.percent)
    region.join(np.arange(len(sets)))
    found = list(range(len(sets)))
    for i, g in enumerate(region.group):
        old, new = max(found[i], found[g]), min(found[i], found[g])
        found = [new if x == old else x for x in found]
    assert found == group


def test_a_chain_of_links_through_a_large_region_is_one_group():
    """Each set shares 19 of 21 items with the next, and the sets lie in random order."""
    n, size = 3000, 20
    place = np.random.default_rng(8).permutation(n)
    prints = (place[:, None] + np.arange(size)).ravel()
    region = Region(np.repeat(np.arange(n), size), prints, n, percent=80)
    region.join(np.arange(n))
    assert set(region.group) == {0}


def listed(sets):
    return (np.repeat(np.arange(len(sets)), [len(s) for s in sets]),
            np.array([g for s in sets for g in sorted(s)], np.uint64))


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_linked_sets_have_a_part_in_common(percent):
    rng = random.Random(percent)
    linked = 0
    for _ in range(1500):
        a = {rng.getrandbits(60) for _ in range(rng.choice([rng.randint(1, 20), rng.randint(1, 300)]))}
        most = len(a) * (100 - percent) // 100 + 1
        b = set(sorted(a)[rng.randint(0, most):]) | {rng.getrandbits(60) for _ in range(rng.randint(0, most))}
        if a != b and 100 * len(a & b) >= percent * len(a | b):
            text, parts = set_parts(*listed([a, b]), 2, percent)
            assert set(parts[text == 0]) & set(parts[text == 1])
            linked += 1
    assert linked > 300


def test_texts_that_share_single_phrases_do_not_meet():
    """Each set has one item in common with the next, which no other set holds."""
    sets = [set(range(99 * i, 99 * i + 100)) for i in range(500)]
    text, parts = set_parts(*listed(sets), len(sets), percent=85)
    assert set(text) == set(range(500))
    assert max(Counter(parts.tolist()).values()) == 1


def test_texts_of_one_group_are_not_all_compared(monkeypatch):
    """3,000 copies with a few changed items each, and 50 sets too far away to link."""
    rng, compared = random.Random(4), []
    sets = [set(range(200)) - set(rng.sample(range(200), 60 if i < 50 else 12)) for i in range(3050)]
    region = Region(*listed(sets), len(sets), percent=85)
    link = Region._link
    monkeypatch.setattr(Region, "_link", lambda self, rows, members: (
        compared.append(len(rows)), link(self, rows, members))[1])
    region.join(np.arange(len(sets)))
    assert len(set(region.group[50:])) == 1
    assert len(set(region.group)) == 51
    assert sum(compared) < 1200


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_shared_ngrams_are_found_across_batches(size):
    from tarmac.llm.near_duplicates import _shared
    rows = sorted([(1, 5), (2, 5), (2, 6), (2, 7), (3, 5), (3, 5), (4, 8), (4, 8), (4, 9), (5, 1), (5, 2)])
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i:i + size])],
                                          names=["gram", "node"]) for i in range(0, len(rows), size)]
    found = Counter(n for b in _shared(iter(batches)) for n in b.column(0).to_pylist())
    assert found == {5: 1, 6: 1, 7: 1, 8: 1, 9: 1, 1: 1, 2: 1}
