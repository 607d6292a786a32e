"""Periodic runs against a search of every period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tarmac.llm.periodic_runs import collapse_runs, find_runs
from tarmac.llm.queries import run_figures
from tests.llm.test_repetition import frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_brute_force(words, least_length=24, least_periods=3):
    """(start, end, period) of every run, from a look at each period in turn."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(least_length, least_periods * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((start, end, period) for (start, end), period in found.items())


@pytest.mark.parametrize("limits", [(24, 3), (6, 2), (5, 3)])
def test_runs_equal_brute_force(limits):
    rng = random.Random(limits[0])
    for _ in range(200):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = []
            for _ in range(rng.randint(0, 6)):
                words += [rng.randint(1, 3) for _ in range(rng.randint(1, 9))] * rng.randint(1, 6)
                words += [rng.randint(1, 9) for _ in range(rng.randint(0, 2))]
            texts.append(words)
        expected, before = [], 0
        for words in texts:
            expected += [(a + before, b + before, p) for a, b, p in runs_by_brute_force(words, *limits)]
            before += len(words)
        symbols = np.array([w for words in texts for w in words], np.uint64)
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in texts])
        got = zip(*(x.tolist() for x in find_runs(symbols, owner, *limits)))
        assert sorted(got) == expected


def test_figures_and_text_left(spark):
    loop = "eins zwei drei vier fünf "
    texts = [None, "", " \n", "word", "ha " * 24, "ha " * 23, "a b c " + loop * 9 + "eins zwei end",
             ("x\ty\n" * 20) + "z " * 30, "漢 字 " * 5_000, "same same " * 20]
    ids = [5, 1, 2, None, 4, 6, 7, 8, 9, 9]
    df = frame(spark, texts, ids)
    got = run_figures(collapse_runs(df)).collect()
    expected = []
    for i, text in zip(ids, texts):
        words = WORD.findall(text or "")
        runs = runs_by_brute_force(words)
        gone = {i for a, b, p in runs for i in range(a + p, b)}
        best = max(runs, key=lambda r: ((r[1] - r[0]) / r[2], -r[0], -r[2]), default=None)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        expected.append((
            i, len(runs), *((best[0], best[1] - best[0], best[2], 1000 * (best[1] - best[0]) // best[2])
                            if best else (None,) * 4),
            sha("".join(f"{a},{b - a},{p}\n" for a, b, p in sorted(runs, key=lambda r: (r[0], r[2])))),
            sha(" ".join(w for i, w in enumerate(words) if i not in gone))))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert run_figures(collapse_runs(df)).collect() == []
