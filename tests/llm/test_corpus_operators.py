"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelpulse.llm import decontamination, html_text, jaccard_join, line_dedup, mixing, personal_data
from parcelpulse.llm import quality_classifier, quality_rules, substring_dedup, web_archive
from parcelpulse.llm.components import components
from parcelpulse.llm.statistics import text_counts
from parcelpulse.plans.workspace import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Texts that are missing, empty, very long, repetitive or not ASCII.
ODD_TEXTS = [None, "", " \t\n", "x", "x" * 50_000, "in " * 3_000, "é ñ 中文 " * 40, "\n\n\n", "a b\x00c"]


def prose(draw: random.Random, n: int) -> str:
    """Invented words; sentences end now and then."""
    words = ["".join(draw.choice("aeioutnrshl") for _ in range(draw.randint(2, 8))) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words)) + "."


def table(spark, texts, **more):
    """Documents numbered from 0, with columns whose names the operators use internally."""
    rows = [(i, t, "source", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, version int")


def by_id(df, column="doc_id"):
    return {row[column]: row for row in df.collect()}


def test_counts_equal_a_plain_count(spark):
    draw = random.Random(1)
    texts = ODD_TEXTS + ["\n".join(draw.choice(["a b c", "a b c d", "", " ", "#x $y", "Ab. cd!"]) for _ in range(12)) for _ in range(40)]
    found = by_id(text_counts(table(spark, texts), ["doc_id"]))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        triples = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


def test_long_lines_of_a_regular_pattern_differ(spark):
    # Each letter says whether the binary digits of its place hold an odd number of ones; the other line is its mirror.
    line = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    mirror = line.translate(str.maketrans("ab", "ba"))
    found = by_id(text_counts(table(spark, [f"{line}\n{mirror}", f"{line}\n{mirror}\n{line}"]), ["doc_id"]))
    assert [found[i].n_dup_lines for i in (0, 1)] == [0, 1]
    assert [found[i].n_distinct_words for i in (0, 1)] == [2, 2]


def test_weighted_votes_find_junk_that_no_single_rule_decides(spark):
    draw = random.Random(2)
    good = [prose(draw, 80) for _ in range(120)]
    shouted = [prose(draw, 80).upper().replace(" ", "!! ") for _ in range(15)]
    listed = [prose(draw, 80).replace(".", "").replace(" ", " | ") for _ in range(15)]
    found = by_id(quality_rules.judge_quality(table(spark, good + shouted + listed + ODD_TEXTS), ["doc_id"]))
    assert all(found[i].kept for i in range(120))
    assert not any(found[i].kept for i in range(120, 150))
    assert len(found) == 150 + len(ODD_TEXTS)
    assert quality_rules.judge_quality(table(spark, []), ["doc_id"]).count() == 0


def test_classifier_orders_held_out_documents(spark):
    draw = random.Random(3)
    texts = [prose(draw, 60) if i % 3 else prose(draw, 60).upper() for i in range(300)]
    docs = table(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None)], "doc_id bigint, quality int")
    fold = F.col("doc_id") % 5
    found = by_id(quality_classifier.score_quality(docs, labels, fold.isin(2, 3, 4), fold == 1))
    held_out = [i for i in range(300) if i % 5 == 0]
    assert np.mean([(found[i].score >= 0.5) == (i % 3 > 0) for i in held_out]) > 0.95
    assert len(found) == 300 + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in found.values())
    unlabelled = quality_classifier.score_quality(docs, labels.limit(0), fold.isin(2, 3, 4), fold == 1)
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_mixture_meets_targets_and_never_overdraws(spark):
    draw = random.Random(4)
    rows = [(i, prose(draw, draw.randint(1, 60)), ["a", "b", None][min(i % 10, 2)]) for i in range(400)] + [(400, None, "a"), (401, "", "é")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    drawn = mixing.draw_mixture(docs, (5, 2, 1), "doc_id").withColumn("times", F.size("shards")).collect()
    size, taken = collections.Counter(), collections.Counter()
    for row in drawn:
        size[row.source] += row["size"]
        taken[row.source] += row["size"] * row.times
        assert row.times <= 3
    assert len(drawn) == len(rows)
    for row in drawn:
        assert row.source_size == size[row.source] and row.target <= 3 * row.source_size
        assert abs(taken[row.source] - row.target) <= 60
    targets = {r.source: r.target for r in drawn}
    assert sum(targets.values()) == pytest.approx(sum(size.values()))
    again = mixing.draw_mixture(docs.repartition(7), (5, 2, 1), "doc_id").collect()
    assert {r.doc_id: r.shards for r in again} == {r.doc_id: r.shards for r in drawn}
    assert mixing.mix(docs, (5, 2, 1), "doc_id").count() == sum(r.times for r in drawn)
    # Every shard is a sample of the whole mixture, so it holds all sources in about their shares.
    parts = mixing.draw_mixture(docs, (5, 2, 1), "doc_id", shards=4).collect()
    assert {r.doc_id: len(r.shards) for r in parts} == {r.doc_id: r.times for r in drawn}
    held = collections.Counter((r.source, shard) for r in parts for shard in r.shards for _ in range(r.size))
    for source in {r.source for r in parts if r.shards and r.size}:
        taken = [held[source, shard] for shard in range(4)]
        assert min(taken) > 0 and max(taken) < 0.5 * sum(taken)
    assert mixing.draw_mixture(docs.limit(0), (5, 2, 1), "doc_id").count() == 0


def test_splitting_tree_deals_every_block_once():
    quotas = np.array([1000, 0, 77, 3])
    shards = mixing.split_quotas(quotas, 7, np.random.default_rng(0))
    assert shards.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(shards.sum(axis=1)) <= 2


def test_shared_passages_go_and_their_first_holder_keeps_them(spark):
    draw = random.Random(5)
    passage = [prose(draw, 6) for _ in range(24)]
    texts = ["\n".join([prose(draw, 5), *passage, prose(draw, 5)]) for _ in range(5)]
    long_line = prose(draw, 60)
    texts += [f"{prose(draw, 4)}\n{long_line}\n{prose(draw, 4)}" for _ in range(3)]
    own = [f"{prose(draw, 5)}\n{passage[0]}" for _ in range(3)]
    found = by_id(line_dedup.drop_repeated_chunks(table(spark, texts + own + ODD_TEXTS), "doc_id"))
    assert found[0].text == texts[0] and found[5].text == texts[5]
    for i in range(1, 5):
        lines = found[i].text.split("\n")
        assert lines[0] == texts[i].split("\n")[0] and lines[-1] == texts[i].split("\n")[-1]
        assert len(lines) < 16
    assert all(long_line not in found[i].text and found[i].text.count("\n") == 1 for i in (6, 7))
    for i, text in enumerate(own + ODD_TEXTS, len(texts)):
        assert found[i].text == text


def test_short_shared_passages_go_whatever_surrounds_them(spark):
    draw = random.Random(15)
    lines = lambda *sizes: "\n".join(prose(draw, n) for n in sizes)
    passages = [lines(*sizes) for sizes in ((25, 25), (10, 20, 21), (17, 17, 17, 17), (49, 1), (12, 12, 12, 12, 12, 12)) for _ in range(6)]
    around = [(lines(draw.randint(1, 30)), lines(draw.randint(1, 30))) for _ in range(2 * len(passages))]
    texts = [f"{a}\n{p}\n{b}" for p, (a, b) in zip(passages * 2, around)]
    brief = [f"{lines(9)}\n{passages[0].split(chr(10))[0]}\n{lines(9)}"]
    found = by_id(line_dedup.drop_repeated_chunks(table(spark, texts + brief), "doc_id"))
    for i, (a, b) in enumerate(around):
        left = found[i].text.split("\n")
        if i < len(passages):
            assert found[i].text == texts[i]
        else:
            assert left[0] == a and left[-1] == b
            assert sum(len(line.split()) for line in left[1:-1]) < line_dedup.PASSAGE_WORDS
    assert found[len(texts)].text == brief[0]


def test_tiling_finds_reordered_items(spark):
    draw = random.Random(6)
    item = prose(draw, 40).split(" ")
    moved = " ".join([*item[20:], prose(draw, 10), *item[:20]])
    part = " ".join([*item[:8], prose(draw, 30)])
    docs = table(spark, [moved, part, prose(draw, 50), " ".join(item).upper(), *ODD_TEXTS])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "zq")], "item_id int, text string")
    found = by_id(decontamination.contaminated(docs, items))
    assert set(found) == {0, 3} and found[0]["item"] == 7
    assert (found[0].n_tiles, found[3].n_tiles, found[3].covered) == (2, 1, 1.0)
    assert decontamination.drop_contaminated(docs, items).count() == docs.count() - 2
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_repetitive_texts_and_items_meet_as_lists_of_places(spark):
    docs = table(spark, ["same " * 400_000, "same other " * 50_000, ""])
    items = spark.createDataFrame([(1, "same " * 60), (2, "other same " * 30)], "item_id int, text string")
    found = by_id(decontamination.contaminated(docs, items))
    assert {i: (r.item, r.covered, r.n_tiles) for i, r in found.items()} == {0: (1, 1.0, 1), 1: (2, 1.0, 1)}
    assert decontamination.contaminated(docs.limit(0), items).collect() == []


def test_tiles_never_overlap():
    draw = np.random.default_rng(0)
    for _ in range(50):
        a, b = draw.integers(0, 2, 40), draw.integers(0, 2, 30)
        starts = np.array([(i, j) for i in range(38) for j in range(28) if (a[i : i + 3] == b[j : j + 3]).all()])
        places = [(starts[starts[:, 1] == j, 0], np.array([j])) for j in np.unique(starts[:, 1])]
        tiles = decontamination.tiles(places, 3)
        in_item = [j + k for n, j, _ in tiles for k in range(n)]
        in_doc = [i + k for n, _, i in tiles for k in range(n)]
        assert len(set(in_item)) == len(in_item) and len(set(in_doc)) == len(in_doc)
        assert all((a[i : i + n] == b[j : j + n]).all() for n, j, i in tiles)
        assert [t[0] for t in tiles] == sorted((t[0] for t in tiles), reverse=True)


def near_copies(draw: random.Random) -> list[str]:
    texts = []
    for _ in range(12):
        words = prose(draw, draw.randint(3, 90)).split(" ")
        for _ in range(draw.randint(1, 9)):
            copy = list(words)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = prose(draw, 1)
            texts.append(" ".join(copy))
    return texts


def test_similarity_join_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    texts = near_copies(random.Random(7)) + ODD_TEXTS
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := WORD.findall(t or "")) else set() for t in texts]
    links = [[j for j, b in enumerate(sets) if j != i and a and b and 5 * len(a & b) >= 4 * len(a | b)] for i, a in enumerate(sets)]
    found = by_id(jaccard_join.similar_documents(table(spark, texts)))
    assert [found[i].n_links for i in range(len(texts))] == [len(x) for x in links]
    for i in range(len(texts)):
        reached, front = {i}, [i]
        while front:
            front = [j for at in front for j in links[at] if j not in reached and not reached.add(j)]
        assert found[i]["class"] == min(reached)
    assert jaccard_join.keep_one_of_each(table(spark, texts)).count() == len({r["class"] for r in found.values()})


def test_runs_reach_the_recall_at_every_depth():
    draw = np.random.default_rng(14)
    shared = draw.random((40_000, jaccard_join.SAMPLES)) < 0.8
    for depth, runs in enumerate(jaccard_join.RUNS, 1):
        met = np.zeros(len(shared), bool)
        for path in jaccard_join._PATHS[:runs]:
            met |= shared[:, path[:depth]].all(axis=1)
        assert met.mean() > 0.998


def test_crowded_buckets_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL", 2)
    draw = random.Random(15)
    texts = [f"{text} {prose(draw, 2)}" for text in (prose(draw, 90), prose(draw, 90)) for _ in range(6)]
    found = by_id(jaccard_join.similar_documents(table(spark, texts)))
    assert [(found[i]["class"], found[i].n_links) for i in range(12)] == [(i // 6 * 6, 5) for i in range(12)]


def test_one_row_of_each_class_stays_whatever_its_key(spark):
    draw = random.Random(13)
    texts = [prose(draw, 60) for _ in range(5)]
    near = texts[1] + " And more."
    rows = [(1, texts[0])] * 3 + [(2, texts[1]), (2, near)] + [(None, texts[2])] * 2 + [(None, texts[3]), (7, texts[3]), (2, texts[4]), (8, None), (8, "")]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    found = collections.Counter((r.doc_id, texts[1] if r.text == near else r.text) for r in kept)
    assert found == collections.Counter([(1, texts[0]), (2, texts[1]), (None, texts[2]), (7, texts[3]), (2, texts[4]), (8, None), (8, "")])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101)], "a bigint, b bigint")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repeated_strings_equal_brute_force(spark):
    draw = random.Random(8)
    parts = ["".join(draw.choice("ab ") for _ in range(draw.choice([150, 199, 200, 201, 260, 700]))) for _ in range(12)]
    texts = ODD_TEXTS + ["x" * 199, "y" * 200, "y" * 201] + ["".join(draw.choice(parts) + draw.choice(["", "q"]) for _ in range(draw.randint(1, 5))) for _ in range(80)]
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    found = by_id(substring_dedup.drop_repeated_strings(table(spark, texts)))
    for i, text in enumerate(data):
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 199):
            if seen[text[at : at + 200]] > 1:
                gone[at : at + 200] = True
        assert found[i].kept == bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        assert found[i].n_removed == gone.sum() and found[i].n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_personal_values_follow_the_patterns():
    # Made-up addresses and numbers; 4111 1111 1111 1111 is the usual test card number.
    text = "Ask a.b@c.d_x@e.f or 10.0.0.256 10.0.0.255, 4111 1111 1111 1111 and +1 (555) 010-9999."
    found = {kind: [text[a:b] for a, b in spans] for kind, spans in personal_data.personal_values(text).items()}
    assert found == {"email": ["a.b@c.d", "_x@e.f"], "ip": ["10.0.0.255"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-9999"]}


def test_words_that_reveal_a_value_are_masked(spark):
    # Made-up people and addresses.
    draw = random.Random(9)
    texts = [f"{prose(draw, 20)} Write to Quillfeather at q@mail.example, please. {prose(draw, 9)}" for _ in range(4)]
    texts += [f"{prose(draw, 20)} Write to us at {i}@mail.example, please." for i in range(60)]
    docs = table(spark, texts + ODD_TEXTS)
    masked = by_id(personal_data.mask(docs))
    assert all("[word] at [email]" in masked[i].text for i in range(4))
    assert all("Write to us at [email], please" in masked[i].text for i in range(4, 64))
    assert [masked[i].text for i in range(64, len(texts + ODD_TEXTS))] == ODD_TEXTS
    assert personal_data.personal_data(docs.limit(0)).count() == 0


def test_words_far_from_values_reveal_their_group(spark):
    # Made-up people, addresses and numbers; each value stands in one text only.
    draw = random.Random(12)
    texts = [f"Quillfeather wrote. {prose(draw, 90)} Answer to {i}@quill.example soon." for i in range(5)]
    texts += [f"Call +1 (555) 010-{i}999 now. {prose(draw, 90)} Yours, Marrowby" for i in range(5)]
    texts += [f"{prose(draw, 90)} They wrote: answer soon, call now. Yours" for _ in range(60)]
    masked = by_id(personal_data.mask(table(spark, texts)))
    assert all(masked[i].text.startswith("[word] wrote. ") and masked[i].text.endswith(" Answer to [email] soon.") for i in range(5))
    assert all(masked[i].text.startswith("Call [phone] now. ") and masked[i].text.endswith(" Yours, [word]") for i in range(5, 10))
    assert [masked[i].text for i in range(10, 70)] == texts[10:]


def test_credentials_and_the_words_that_reveal_them_are_masked(spark):
    # Made-up credentials, in five texts the same one.
    draw = random.Random(13)
    texts = [f"Host vault7x is up. {prose(draw, 30)} deploy_token = \"9f3kq81zz0ab4c\" {prose(draw, 5)}" for _ in range(5)]
    texts += ["apiKey: 'AB12cd34EF56gh78==' and password=hunter2hunter2", "Mail a@b.example, secret: f00-ba4-f00-ba4"]
    plain = ["The password: unforgettable, said she.", "token = 5", "Our token economy: 123456789012", "secret=" * 5_000, "token" * 20_000]
    texts += plain + [f"{prose(draw, 30)} Host is up." for _ in range(40)]
    docs = table(spark, texts)
    found = by_id(personal_data.personal_data(docs))
    assert [found[i].n_secret for i in range(12)] == [1] * 5 + [2, 1] + [0] * 5
    # The digest covers the four patterns only.
    assert found[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert (found[6].n_email, found[6].base_sha256) == (1, hashlib.sha256(b"email:5:16").hexdigest())
    assert found[6].spans == "email:5:16,secret:26:41"
    masked = by_id(personal_data.mask(docs))
    assert all(masked[i].text.startswith("Host [word] is up. ") and '= "[secret]" ' in masked[i].text for i in range(5))
    assert masked[5].text == "apiKey: '[secret]' and password=[secret]"
    assert [masked[i].text for i in range(7, len(texts))] == texts[7:]


def test_no_word_reveals_a_value_that_all_texts_hold(spark):
    # A made-up contact address in the footer of every page.
    texts = [f"Page {i} of the catalogue. Contact: info@shop.example" for i in range(4)]
    masked = by_id(personal_data.mask(table(spark, texts)))
    assert [masked[i].text for i in range(4)] == [f"Page {i} of the catalogue. Contact: [email]" for i in range(4)]


def test_archives_hold_each_payload_once_and_read_back_whole(spark):
    tricky = "WARC/1.1\r\nContent-Length: 5\r\n\r\nabc\r\n\r\n" * 9
    pages = [(5, "http://b.example/x", tricky), (3, "http://a.b.example/", tricky), (4, None, "short"), (6, "http://b.example/x y\r\n", "short"), (7, "http://B.example/X", None), (8, "", "é" * 60)]
    path = run_dir(spark, "test_archives")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id int, url string, html string"), path, F.lit("2024-01-01T00:00:00Z"))
    index = web_archive.capture_index(spark, path).withColumn("id", web_archive.record_key(F.col("record_id")).cast("int")).collect()
    found = {r.id: r for r in index}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {5}
    assert found[5].refers_to == found[3].record_id
    assert [r.url_key for r in index] == sorted(r.url_key for r in index)


def test_loser_tree_merges_runs():
    draw = random.Random(10)
    for n in range(7):
        runs = [sorted((draw.randint(0, 9), i) for _ in range(draw.randint(0, 8))) for i in range(n)]
        assert list(web_archive.merge_runs([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>One<p>Two <b>bo</b>ld<br>line", "One\n\nTwo bold\nline"),
        ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>end", "- a\n- b\n\n  3. c\n  4. d\n\nend"),
        ("<table><tr><th>Name<th>N<tr><td>abc def<td>1</table>after", "Name     N\nabc def  1\n\nafter"),
        ("<head><title>t</title><style>p{}</style></head><script>if(a<b){}</script><div hidden>x</div>seen&amp;", "seen&"),
        ("<div style='display: none'>x<p>y</div><pre>a\n  b</pre>", "a\n  b"),
        ("a < b </nothing> <", "a < b <"),
        ("<table><tr><td>a</td>stray<td>b</td></tr></table>", "stray\na  b"),
        ("<b aria-hidden=true>seen</b> <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math>", "seen x=1"),
        ("<svg><title/><defs><text>no</text></defs><path d='M0'/><text>one</text><text>two</text></svg>", "one\ntwo"),
        ("<table><tr><th colspan=2>Wide heading<th>C<tr><td>a<td>bb<td>c</table>", "Wide heading  C\na  bb         c"),
        ("<table><tr><td rowspan=2>r<td>1<td>2<tr><td>3<td>4<tr><td>5</table>", "r  1  2\n   3  4\n5"),
        ("<table><tr><td><h1>Head</h1><p>Text<ul><li>a<li>b</ul><td>side<tr><td>x<td>y</table>", "Head\n\nText\n\n- a\n- b\nside\nx  y"),
        ("<table><tr><td>a<td><table><tr><td>in<td>ner</table></table>", "a  in  ner"),
        ("", ""),
        (None, None),
    ],
)
def test_page_layout(page, text):
    assert html_text.page_text(page) == text


def test_long_cells_do_not_widen_all_rows():
    long, wide = "x" * 100_000, "<td>c" * 1_000
    page = f"<table><tr><td>{long}<td>b" + "<tr><td>a<td>b" * 2_000 + f"<tr>{wide}" + "<tr><td colspan=999><td>z" * 2_000 + "</table>"
    text = html_text.page_text(page)
    assert len(text) < 1_000_000 and text.startswith(long + "  b\na  b\n") and text.endswith("z")


def test_pages_keep_their_rows_and_columns(spark):
    rows = [(1, "<p>a", "old"), (1, "<p>a", "old"), (2, None, None), (None, "", "t")]
    pages = spark.createDataFrame(rows, "page int, html string, text string")
    found = html_text.extract_text(pages)
    assert found.columns == ["page", "text"]
    assert sorted(map(repr, found.collect())) == sorted(f"Row(page={i}, text={t!r})" for i, t in [(1, "a"), (1, "a"), (2, None), (None, "")])
    assert html_text.extract_text(pages.limit(0), to="html").columns == ["page", "text", "html"]
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_deeply_nested_pages_are_read():
    for tag in ("<div>", "<ul><li>", "<table><tr><td>"):
        assert html_text.page_text(tag * 3_000 + "x").strip(" -") == "x"
