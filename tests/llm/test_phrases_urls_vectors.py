"""Collocations, URL verdicts and whitening against brute force, on small made-up rows."""

from __future__ import annotations

import collections
import math
import random
import re
import weakref

import numpy as np
import pytest

from parcelpulse.llm import collocations, url_filter, whitening
from parcelpulse.llm.url_filter import Rule


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def ranked_phrases(texts, at_least, top):
    """The rows of `collocations`, counted one phrase at a time."""
    count, total = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                count[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, seen in count.items():
        frequent = {p: a for p, a in seen.items() if a >= at_least and len(p) > 1}
        inner = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * seen[q]}
        found = []
        for p, a in frequent.items():
            if p not in inner:
                cuts = [(10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_a_plain_count(spark, top):
    draw = random.Random(4)
    words = ["the", "The", "of", "new", "york", "ÉTÉ", "a", "b-c", " ", "x" * 2000, "中文"]
    joints = [" ", "  ", "\t", ", ", ".", "\n", " "]
    texts = [("".join(draw.choice(words) + draw.choice(joints) for _ in range(draw.randint(0, 60))), draw.choice(["en", "fr", None])) for _ in range(120)]
    texts += [(None, "en"), ("", None), ("new york new york " * 2000, "en"), ("rare", "de")] + [("same text here", "fr")] * 30
    docs = spark.createDataFrame([(t, lang, 1, "p") for t, lang in texts], "text string, lang string, n int, phrase string")
    found = collocations.collocations(docs, at_least=10, top=top)
    assert sorted(map(tuple, found.collect())) == ranked_phrases(texts, 10, top)


def test_phrases_that_the_sample_misses_are_found_in_further_passes(spark, monkeypatch):
    texts = [("one two three", "en")] * 12 + [("four five six. one two", "en")] * 5
    docs = spark.createDataFrame(texts, "text string, lang string")
    expected = {(r.phrase, r.n) for r in collocations.frequent_phrases(docs).collect()}
    monkeypatch.setattr(collocations, "SAMPLE", 0.0)
    assert {(r.phrase, r.n) for r in collocations.frequent_phrases(docs).collect()} == expected
    assert {("one two three", 12), ("two three", 12), ("one two", 17), ("one", 17)} < expected


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


RULES = [Rule(True, "com"), Rule(False, "example.com", "/en/"), Rule(True, "www.example.com", "/en/"), Rule(False, "net", "/es/")]
#: URL, host, path and the rule that holds.
URLS = [
    ("http://a.Example.COM/en/1?x=/y", "a.example.com", "/en/1", "example.com/en/"),
    ("http://www.example.com/en/1#/z", "www.example.com", "/en/1", "www.example.com/en/"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/"),
    ("https://example.com", "example.com", "", None),
    ("http://b.net/es/?q=http://c.com/", "b.net", "/es/", "net/es/"),
    ("http://b.net?/es/", "b.net", "", None),
    ("http://planet/es/", "planet", "/es/", None),
    ("b.com/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    ("http://x.org/\n" + "é" * 20_000, "x.org", "/\n" + "é" * 20_000, None),
]


def test_longest_fitting_rule_decides(spark):
    rows = [(i, url, "host") for i, (url, *_) in enumerate(URLS)] + [(0, URLS[0][0], "again")]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id int, url string, host string"), RULES).collect()
    assert len(found) == len(rows)
    for row in found:
        _, host, path, rule = URLS[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        if rule:
            assert row.verdict == ("allow" if {r.name: r.allow for r in RULES}[rule] else "block")
        assert row.verdict in ("allow", "block")
    assert {r.verdict for r in found if r.page_id in (9, 10)} == {"allow"}
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id int, url string"), RULES).collect() == []
    unruled = url_filter.judge_urls(spark.createDataFrame(rows, "page_id int, url string, host string"), []).collect()
    assert {(r.rule, r.verdict) for r in unruled} == {(None, "allow")}


def test_character_weights_equal_recursive_smoothing(spark):
    texts = [("abcabd", True), ("abxy", True), ("zzabca", False), ("ab", False), ("qabce", None)]
    size = url_filter.CONTEXT + 1
    grams = [("\x02" * (size - 1) + t)[i : i + size] for t, _ in texts for i in range(len(t))]
    taught = {k: [("\x02" * (size - 1) + t)[i : i + size] for t, a in texts if a is k for i in range(len(t))] for k in (True, False)}
    symbols = len({g[-1] for g in grams})

    def chance(gram, kind):
        if not gram:
            return 1 / symbols
        context = [g[-len(gram) :] for g in taught[kind] if g[-len(gram) : -1] == gram[:-1]]
        kinds = len(set(context))
        return (context.count(gram) + kinds * chance(gram[1:], kind)) / (len(context) + kinds) if context else chance(gram[1:], kind)

    found = url_filter.character_weights(spark.createDataFrame(texts, "text string, allow boolean")).collect()
    assert {r.gram for r in found} == set(grams)
    for row in found:
        assert row.weight == pytest.approx(math.log(chance(row.gram, True) / chance(row.gram, False)))


def test_models_tell_unruled_urls_apart(spark):
    """Invented hosts: garden words are allowed, casino words blocked."""
    draw = random.Random(5)
    kinds = {True: ["rose", "tulip", "garden", "seeds"], False: ["casino", "jackpot", "bets", "slots"]}
    url = lambda good, end: "http://" + "-".join(draw.sample(kinds[good], 2)) + str(draw.randint(0, 999)) + end
    rows = [(url(good, ".com/" if good else ".net/"), good) for good in (True, False) for _ in range(150)]
    rows += [(url(good, ".org/"), good) for good in (True, False) for _ in range(100)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(rows)], "page_id int, url string")
    found = url_filter.judge_urls(pages, [Rule(True, "com"), Rule(False, "net")]).where("rule IS NULL").collect()
    right = sum((r.verdict == "allow") == rows[r.page_id][1] for r in found)
    assert len(found) == 200 and right >= 190


def test_whitening_equals_a_direct_computation(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(300, 5)) @ draw.normal(size=(5, 5))
    vectors[200:] = vectors[0]
    rows = [(i, v.tolist(), "w") for i, v in enumerate(vectors)]
    odd = [None, [1.0] * 4 + [None], [1.0] * 4 + [math.nan], [math.inf] * 5, [1.0] * 4, [], [1e300] * 5]
    table = spark.createDataFrame(rows + [(1000 + i, v, "odd") for i, v in enumerate(odd)] + [(None, vectors[1].tolist(), "id")], "vec_id bigint, embedding array<double>, weight string")
    found = whitening.whiten(table, components=3).collect()
    assert len(found) == 301 and {r.vec_id for r in found} == {*range(300), None}

    x = np.floor(1024 * np.vstack([vectors, vectors[1]])) + 100_000
    total, n = x.sum(axis=0).astype(int), len(x)
    centred = x - x.mean(axis=0)
    spread = centred.T @ centred / n
    variances, directions = np.linalg.eigh(spread)
    expected = centred @ directions[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    got = np.array([r.whitened for r in sorted(found, key=lambda r: 300 if r.vec_id is None else r.vec_id)])
    assert np.allclose(got, expected * np.sign((got * expected).sum(axis=0)), atol=1e-9)
    for row in found:
        place = 300 if row.vec_id is None else row.vec_id
        assert row.n == n and row.identity_error < 1e-9
        assert row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[place], total))
        assert np.allclose(row.explained, variances[::-1][:3] / np.trace(spread))


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id int, embedding array<float>"
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(2, 0, [None, None])] * 2
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0])], schema), count_copies=False).collect()
    assert [(r.n, abs(round(r.whitened[0], 9)), r.whitened[1]) for r in line] == [(2, 1.0, None)] * 3
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []


def test_counted_phrases_do_not_stay_in_memory(monkeypatch):
    monkeypatch.setattr(collocations, "_TOGETHER", 5)
    made = []

    def block(i):
        hashes = np.full(3, i, np.uint64)
        made.append(weakref.ref(hashes))
        return [hashes]

    gathered = collocations._gathered(block(i) for i in range(4))
    assert next(gathered).tolist() == [0, 0, 0, 1, 1, 1]
    assert made[0]() is None
    assert [h.tolist() for h in gathered] == [[2, 2, 2, 3, 3, 3]]


def test_counts_leave_a_task_in_small_batches(monkeypatch):
    monkeypatch.setattr(collocations, "_BATCH_ROWS", 2)
    hashes = np.array([7, 1, 7, 2**63 + 5, 3, 7, 3], np.uint64)
    batches = list(collocations._counted(hashes))
    assert [b.num_rows for b in batches] == [2, 2]
    assert [tuple(r.values()) for b in batches for r in b.to_pylist()] == [(1, 1), (3, 2), (7, 3), (5 - 2**63, 1)]
    assert not list(collocations._counted(np.zeros(0, np.uint64)))
