"""Tokens, languages, perplexity, archives, benchmark passages and personal data."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from tarmac.llm import (byte_bpe, decontamination, kneser_ney, language_id, personal_data, queries,
                        warc)
from tarmac.llm.packed import place_in_table
from tarmac.session import work_dir


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                            "byte_bpe_multi_50k.tiktoken"))


def frame(spark, rows, ddl="doc_id long, text string"):
    return spark.createDataFrame(rows, ddl)


def test_tokens_equal_the_library(spark, ranks):
    own = byte_bpe.Encoder(ranks)
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks,
                              special_tokens={})
    rng = random.Random(3)
    parts = ["a", "b", " ", "  ", "\n", "é", "漢", "the", "ing", "1", "\u0085", "🙂", "'s", "--", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(2000)]
    texts += ["a" * 3000, "ab" * 900, " " * 2000 + "x"]
    for t in texts:
        assert np.frombuffer(own.encode(t), "<u4").tolist() == other.encode_ordinary(t)
        assert own.decode(own.encode(t)) == t.encode()
    df = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (2, "two words", "z")],
                               "doc_id long, text string, token_ids string")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(df, ranks), ranks).collect()
    assert [bytes(r.decoded) for r in rows] == [b"", b"", b"two words"]


def test_prefix_table_follows_appends_and_edits(ranks):
    vocabulary = byte_bpe.Vocabulary(ranks)
    rng = random.Random(4)
    table = byte_bpe.PrefixTable(vocabulary)
    for _ in range(200):
        new = "".join(rng.choices("abcdehinorst", k=rng.randint(0, 9))).encode()
        if rng.random() < 0.5:
            table.append(new)
        else:
            start = rng.randint(0, len(table.data))
            table.replace(start, min(len(table.data), start + rng.randint(0, 9)), new)
        assert table.ids() == byte_bpe.PrefixTable(vocabulary, table.data).ids()


def made_up_language(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"]}
    rows = [(made_up_language(rng, s, 30), lang) for lang, s in syllables.items() for _ in range(40)]
    rows += [(None, "aa"), ("no language", None)]
    model = language_id.train(frame(spark, rows, "text string, lang string"))
    test = [(i, made_up_language(rng, syllables["ab"[i % 2] * 2], 20)) for i in range(40)]
    got = language_id.identify(frame(spark, test), model).collect()
    assert all(r.lang_pred == "ab"[r.doc_id % 2] * 2 and 0.5 < r.score <= 1 for r in got)
    odd = language_id.identify(frame(spark, [(1, None), (2, ""), (3, "12 ... 7")]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    none = language_id.train(frame(spark, [], "text string, lang string"))
    assert language_id.identify(frame(spark, test[:1]), none).first().lang_pred == "und"


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = frame(spark, [(1, "some words", None), (2, "12 ... 7", None), (3, None, None)],
                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [tuple(r) for r in kept.collect()] == [(1, "some words", None)]


def test_evidence_is_the_same_when_the_table_of_unseen_words_fills_up(monkeypatch):
    words = language_id.Frequencies({"ab": 0}, np.array([[-1, -2]], np.float32))
    grams = language_id.Frequencies({"a": 0, "b": 1, "ca": 2},
                                    np.array([[-3, -1], [-1, -5], [-2, -4]], np.float32))
    model = language_id.LanguageModel(["xx", "yy"], words, grams)
    text = ["ab", "ca", "bba", "q", "aab", "ca", "ba", "ab", "cab", "bb"]
    # Means of the longest known n-grams: ca and cab have "ca", q has none.
    mean = {"ab": (-1, -2), "ca": (-2, -4), "cab": (-2, -4), "q": (0, 0), "bb": (-1, -5),
            "bba": (-5 / 3, -11 / 3), "aab": (-7 / 3, -7 / 3), "ba": (-2, -3)}
    for room in (2, 3, 100):
        monkeypatch.setattr(language_id, "CACHED_WORDS", room)
        evidence = language_id.Evidence(model)
        for _ in range(2):
            assert np.allclose(evidence.total(text), np.sum([mean[w] for w in text], axis=0))
    assert np.allclose(evidence.total([]), 0)


def test_model_shares_add_up_and_rank_texts(spark, monkeypatch):
    good = [(i, " ".join(random.Random(i).choices(["low", "lower", "slow", "owl"], k=40)), "en")
            for i in range(30)]
    docs = frame(spark, good + [(90, "#$%&" * 30, "en"), (91, None, None), (92, "", "en")],
                 "doc_id long, text string, lang string")
    tables = kneser_ney.train(docs.where("doc_id < 30"))
    scorer = kneser_ney.Scorer(tables.toArrow())
    chars = sorted(set("".join(t for _, t, _ in good)) | {"\n"})
    points = np.frombuffer("".join("slow" + c for c in chars).encode("utf-32-le"), np.uint32)
    total = np.exp(scorer.log_probabilities(points, np.arange(len(chars)) * 5 + 4)).sum()
    assert 0.98 < total <= 1.0001  # the rest is left for unknown characters
    trusted = docs.where("doc_id < 30").select("doc_id")
    whole = {r.doc_id: r for r in kneser_ney.judge(docs, trusted).collect()}
    assert sum(r.kept for r in whole.values()) >= 29
    assert not whole[90].kept and not whole[91].kept and whole[92].perplexity is None
    monkeypatch.setattr(kneser_ney, "SHARD_ROWS", 50)
    for r in kneser_ney.judge(docs, trusted).collect():
        assert r.perplexity == pytest.approx(whole[r.doc_id].perplexity)


def test_shards_stay_small_when_one_character_precedes_most_others(spark, monkeypatch):
    sizes, rng = [], random.Random(9)
    docs = frame(spark, [(i, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300)))
                         for i in range(20)])
    tables = kneser_ney.train(docs)
    monkeypatch.setattr(kneser_ney, "SHARD_ROWS", tables.count() // 8)
    share = type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast",
                        lambda self, rows: sizes.append(rows.num_rows) or share(self, rows))
    kneser_ney.perplexity(docs, tables, ["doc_id"])
    assert sum(sizes) == tables.count() and max(sizes) < 2 * kneser_ney.SHARD_ROWS


def test_toxic_texts_are_not_trusted(spark):
    """Texts and labels are made up for the test."""
    folder = work_dir(spark, "labelled-texts")
    write = lambda n, words: [(n + i, " ".join(random.Random(i).choices(words, k=40)), "en")
                              for i in range(30)]
    docs = write(0, ["low", "lower", "slow", "owl"]) + write(100, ["bad", "nag", "jab", "gab"])
    frame(spark, docs, "doc_id long, text string, lang string").write.parquet(
        f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 100) or None) for i, _, _ in docs]
    frame(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    kept = {r.doc_id for r in queries.document_perplexity(spark, folder).collect() if r.kept}
    assert len(kept) >= 29 and max(kept) < 100


def test_archives_give_back_every_page(spark):
    long = "<p>é</p>" * 200
    pages = [(1, "http://b.example.org/x?q=1", long), (7, "https://a.example.org/", long),
             (7, "https://a.example.org/again", long), (3, None, None), (None, "nohost", "short"),
             (4, "http://c.example/\n", "short"), (5, "HTTP://A.example.org/", "other")]
    folder = work_dir(spark, "warc-test")
    directory = warc.write_archives(frame(spark, pages, "page_id long, url string, html string"), folder)
    rows = warc.read_archives(directory, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        html = {p[0]: p[2] for p in pages}[r.page_id] or ""
        assert (r.payload_bytes, r.payload_digest) == (
            len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
    assert sorted((r.page_id, r.refers_to) for r in rows if r.record_type == "revisit") == [(1, 7), (7, 7)]
    found = warc.lookup(spark, directory, folder, frame(
        spark, [(0, "http://a.EXAMPLE.org/"), (0, "http://absent.example/")], "n int, url string"))
    assert sorted(r.page_id for r in found.collect()) == [5, 7]
    empty = frame(spark, [], "page_id long, url string, html string")
    folder = work_dir(spark, "warc-test")
    assert warc.read_archives(warc.write_archives(empty, folder), folder).count() == 0


def test_masks_hit_every_tolerated_window():
    o = decontamination.Overlap()
    for bad in combinations(range(o.window), o.replaced):
        assert any(not {s + i for i in m} & set(bad)
                   for m in o.masks for s in range(o.window - m[-1]))


def test_benchmark_passages_are_found(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    item = rng.choices(words, k=20)
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    spoiled = [w if i % 3 else "other" for i, w in enumerate(item)]
    texts = [item, rng.choices(words, k=50) + changed, spoiled, rng.choices(words, k=200),
             item[:13], item[:9]]
    docs = frame(spark, [(i, " ".join(t).upper()) for i, t in enumerate(texts)] + [(0, None), (None, "")])
    bench = frame(spark, [(1, " ".join(item)), (2, None), (3, "not there")], "item_id long, text string")
    found = decontamination.contaminated(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (4, 1)}
    left = decontamination.without_contaminated(docs, bench)
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 0, 2, 3, 5]


def test_every_item_is_searched_for(spark):
    """Short items in a row, items without spaces by character; against all alignments."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(12)] + list("漢字仮名交")
    spaced = lambda ws: re.sub("(?<=[漢字仮名交]) (?=[漢字仮名交])", "", " ".join(ws))
    items = [rng.choices(words, k=n) for n in (1, 2, 3, 4, 5, 6, 6, 13, 16, 20)] + [list("漢字仮名交" * 3)]
    texts = [rng.choices(words, k=rng.randint(0, 40)) for _ in range(150)]
    for t in texts[::3]:
        item = list(rng.choice(items[4:]))
        if len(item) >= 13:
            item[rng.randrange(len(item))] = "other"
        t[len(t) // 2:len(t) // 2] = item

    def holds(text, item):
        width = min(13, len(item))
        least = width - width * 2 // 13
        for shift in range(-len(item), len(text)):
            same = [0 <= shift + i < len(text) and text[shift + i] == w for i, w in enumerate(item)]
            if any(sum(same[s:s + width]) >= least for s in range(len(item) - width + 1)):
                return True
        return False

    found = decontamination.contaminated(
        frame(spark, [(i, spaced(t)) for i, t in enumerate(texts)]),
        frame(spark, [(i, spaced(t)) for i, t in enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {
        (i, j) for i, t in enumerate(texts) for j, item in enumerate(items) if holds(t, item)}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10))
               for i, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_equals_plain_patterns(spark):
    """Addresses and numbers here are made up for the test."""
    rng = random.Random(7)
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) < 256 for x in s.split("."))),
             "card": (r"[0-9]([ -]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    parts = ["a@b.c", "x.y%z@q-1.example.org", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111",
             "4111111111111112", "+1 (555) 010-9999", "-", " ", "é", "🙂", "7", "", "a", "+"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(800)]
    secret = "9f" * 20
    texts += [f'token = "{secret}"'] * 5 + ["plainwordswithoutanydigit 1234567890123456789012"] * 5
    df = frame(spark, [*enumerate(texts), (-1, None)])
    model = personal_data.train(df)
    found = personal_data.find_personal_data(df, model)
    for r in found.collect():
        t = texts[r.doc_id] if r.doc_id >= 0 else ""
        want = [(k, m.start(), m.end()) for k, (p, ok) in kinds.items()
                for m in re.finditer(p, t) if ok(m[0])]
        assert [tuple(s) for s in r.pii_spans if s.kind != "secret"] == want
        if r.doc_id >= 800:
            assert (secret in t) == any(s.kind == "secret" for s in r.pii_spans)
    clean = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert clean[800] == 'token = "<secret>"' and clean[-1] is None


def test_row_numbers_do_not_follow_the_number_of_cores(spark):
    option = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(option, None)
    spark.conf.unset(option)
    try:
        place_in_table()
        assert int(spark.conf.get(option)) == spark.sparkContext.defaultParallelism
        spark.conf.set(option, 3)
        place_in_table()
        assert spark.conf.get(option) == "3"
    finally:
        spark.conf.unset(option) if before is None else spark.conf.set(option, before)
