"""Finding personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. A word can
reveal a value just as well: if a name stands only where one phone number stands, masking
the number alone hides nothing. How much a word reveals is measured over the corpus, as
the share of the value's information content that the word carries:

    ln(N * n(value, word) / (n(value) * n(word))) / ln(N / n(value))

with N different texts, and n of them holding what is in brackets. It is 1 for a word that
occurs only with the value and near 0 for a common word.

Most values stand in one text only, which is no evidence. So words are also measured against
the group a value belongs to: the domain of an address, the area of a phone number, the
network of an IP address, the issuer of a card.

Credentials have no pattern of their own, but the name they are assigned to gives them away:
`api_key: "…"`. They are protected like the other values, but belong to no group.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from parcelpulse.llm import textscan as ts
from parcelpulse.llm.hash_filter import HashFilter
from parcelpulse.llm.scans import marked
from parcelpulse.llm.staging import stage

#: A word is masked if it carries so much of a value's information.
DISCLOSED = 0.9
#: Different texts in which value and word must meet; fewer are no evidence.
MEETINGS = 3
#: A group counts if one text in so many, or fewer, belongs to it; a wider one singles out nobody.
GROUPED = 2

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A part of an address never starts inside a run of digits, so only whole runs are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_SECRET = re.compile(
    r"(?i:token|secret|passw(?:or)?d|(?:api|access|private)[_-]?key)[A-Za-z0-9_-]{0,32}"
    r"[\"']?\x20{0,8}[:=]\x20{0,8}[\"']?([A-Za-z0-9+/_.~-]{12,}={0,2})"
)
_TERM = re.compile(r"[^\W_]{3,}")


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            begin = at
            while begin > done and text[begin - 1] in _LOCAL:
                begin -= 1
            if begin < at:
                done = domain.end()
                yield begin, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def personal_values(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind in code points, from the left, never overlapping within a kind."""
    ips = (m for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
    cards = ((m, _NO_DIGIT.sub("", m[0])) for m in _CARD.finditer(text) if m.end() - m.start() >= 13)
    phones = (m for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15)
    return {
        "email": list(emails(text)),
        "ip": [m.span() for m in ips],
        "card": [m.span() for m, digits in cards if 13 <= len(digits) <= 19 and luhn(digits)],
        "phone": [m.span() for m in phones],
    }


def secrets(text: str) -> list[tuple[int, int]]:
    """Spans of credentials: values with letters and digits that are assigned to a telling name."""
    return [m.span(1) for m in _SECRET.finditer(text) if any(map(str.isdigit, m[1])) and any(map(str.isalpha, m[1]))]


def protected_values(text: str) -> dict[str, list[tuple[int, int]]]:
    """`personal_values`, then credentials as kind `secret`."""
    return personal_values(text) | {"secret": secrets(text)}


def group_of(kind: str, value: str) -> str:
    """What a personal value shares with others from the same place."""
    if kind == "email":
        return value[value.rindex("@") :].lower()
    if kind == "ip":
        return "ip " + ".".join(str(int(part)) for part in value.split(".")[:2])
    digits = _NO_DIGIT.sub("", value)
    return f"{kind} {digits[:6] if kind == 'card' else digits[:-7]}"


def terms(text: str) -> set[str]:
    """The different words of a text, in lower case."""
    return {word.lower() for word in set(_TERM.findall(text))}


def _hash_texts(texts: list[str]) -> np.ndarray:
    """The hash that `Hasher` gives the same bytes anywhere in a text."""
    data = [t.encode() for t in texts]
    ends = np.cumsum([0, *map(len, data)])
    return ts.Hasher(np.frombuffer(b"".join(data), np.uint8)).spans(ends[:-1], ends[1:]).view(np.int64)


def _hash_lists(lists: list[list[str] | set[str]]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(_hash_texts([t for some in lists for t in some])))


def find_values(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each row of `docs`: counts by kind and spans, and hashes of its values, their groups and, if it has any, all words."""
    made = ", ".join(f"n_{kind} bigint" for kind in (*KINDS, "secret"))
    lists = ("exact", "groups", "words")
    schema = f"key {docs.schema[key].dataType.simpleString()}, version bigint, {made}, base_sha256 string, values string, " + ", ".join(f"{c} array<bigint>" for c in lists)

    def scan(batches):
        for batch in batches:
            for part, _, _ in ts.blocks([batch], "text"):
                counts, digests, spans, exact, groups, words = [], [], [], [], [], []
                for text in part.column("text").to_pylist():
                    found = protected_values(text or "")
                    counts.append([len(places) for places in found.values()])
                    base = ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in found[kind])
                    digests.append(hashlib.sha256(base.encode()).hexdigest())
                    spans.append(",".join(f"{kind}:{a}:{b}" for kind, places in found.items() for a, b in places))
                    exact.append({text[a:b].lower() for places in found.values() for a, b in places})
                    groups.append({group_of(kind, text[a:b]) for kind in KINDS for a, b in found[kind]})
                    words.append(terms(text) if spans[-1] else ())
                counts = [pa.array(c) for c in np.array(counts, np.int64).T]
                names = ["key", "version", *(f"n_{kind}" for kind in (*KINDS, "secret")), "base_sha256", "values", *lists]
                hashed = [_hash_lists(some) for some in (exact, groups, words)]
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("version"), *counts, pa.array(digests), pa.array(spans), *hashed], names)

    return _versions(docs, key, text).mapInArrow(scan, schema)


def _versions(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("version"), F.col(f"`{text}`").alias("text"))


def _only(texts: DataFrame, column: str, wanted: HashFilter) -> DataFrame:
    """`texts` with those hashes in the lists of `column` that `wanted` may hold; rows left without any go."""
    at = texts.columns.index(column)

    def shorten(batches):
        for batch in batches:
            lists = batch.column(at)
            hashes = lists.flatten().to_numpy(zero_copy_only=False)
            held = wanted.may_hold(hashes)
            ends = np.concatenate([[0], np.cumsum(held)])[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])]
            columns = batch.columns
            columns[at] = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[held]))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pa.array(np.diff(ends) > 0))

    return texts.mapInArrow(shorten, texts.schema)


def find_words(docs: DataFrame, key: str, text: str, wanted: HashFilter) -> DataFrame:
    """`key`, `version`, `word` and `places` of the wanted words of each text; places within values don't count."""
    schema = f"key {docs.schema[key].dataType.simpleString()}, version bigint, word bigint, places array<struct<begin: int, end: int>>"

    def scan(batches):
        for batch in batches:
            for part, _, _ in ts.blocks([batch], "text"):
                texts = part.column("text").to_pylist()
                words = [list(terms(text or "")) for text in texts]
                hashes = _hash_texts([w for some in words for w in some])
                held, at = wanted.may_hold(hashes), 0
                owner, found, places = [], [], []
                for i, some in enumerate(words):
                    here = {some[j]: hashes[at + j] for j in np.flatnonzero(held[at : at + len(some)])}
                    at += len(some)
                    if here:
                        where = _places(texts[i], here)
                        owner += [i] * len(here)
                        found += here.values()
                        places += [where[word] for word in here]
                rows = pa.array(owner, pa.int64())
                spans = pa.array(places, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))
                yield pa.RecordBatch.from_arrays([part.column("key").take(rows), part.column("version").take(rows), pa.array(found, pa.int64()), spans], ["key", "version", "word", "places"])

    return _versions(docs, key, text).mapInArrow(scan, schema)


def _places(text: str, words: dict[str, int]) -> dict[str, list[dict[str, int]]]:
    """Where each word stands outside of values; nowhere if the text holds no value."""
    places = {word: [] for word in words}
    taken = sorted(span for spans in protected_values(text).values() for span in spans)
    if taken:
        begins, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
        for word in _TERM.finditer(text):
            if (term := word[0].lower()) in places:
                before = bisect_left(begins, word.end())
                if not before or reach[before - 1] <= word.start():
                    places[term].append({"begin": word.start(), "end": word.end()})
    return places


def revealing_words(docs: DataFrame, found: DataFrame, key: str, text: str) -> DataFrame:
    """`key`, `version`, `begin` and `end` of every word that reveals a value of its text, or the value's group."""
    total = found.select("version").distinct().count()
    held = found.where(F.size("exact") > 0)
    each = [held.select("version", F.explode(c).alias("value"), F.lit(n).alias("parts")) for c, n in (("exact", 1), ("groups", GROUPED))]
    values = each[0].union(each[1]).distinct().groupBy("value", "parts").agg(F.count("*").alias("with_value"))
    # What stands in every text carries no information that a word could reveal.
    held_apart = (F.col("with_value") < total) & (F.col("with_value") * F.col("parts") <= total)
    values = stage(values.where((F.col("with_value") >= MEETINGS) & held_apart), "personal_support")
    most = values.agg(F.max("with_value")).first()[0]
    if most is None:
        return found.select("key", "version", F.lit(0).alias("begin"), F.lit(0).alias("end")).limit(0)

    def disclosed(with_word: str) -> Column:
        shared = F.ln(total * F.col("both") / (F.col("with_value") * F.col(with_word)))
        return shared / F.ln(total / F.col("with_value"))

    # One row for each different text with values that others have too.
    texts = held.select("version", F.concat("exact", "groups").alias("values"), "words")
    texts = stage(_only(texts, "values", HashFilter(values, "value")).dropDuplicates(["version"]), "personal_texts")
    # Words too rare or too common to reveal any value are left out before they are paired with values.
    seen = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("seen"))
    seen = seen.where((F.col("seen") >= MEETINGS) & (F.ln(total / F.col("seen")) >= DISCLOSED * F.ln(total / F.lit(most)) - 1e-9))
    seen = stage(seen, "personal_vocabulary")

    def paired(wanted: HashFilter) -> DataFrame:
        rows = _only(texts, "words", wanted).select("version", "values", F.explode("words").alias("word"))
        return rows.select("version", F.explode("values").alias("value"), "word")

    pairs = paired(HashFilter(seen, "word")).groupBy("value", "word").agg(F.count("*").alias("both")).where(F.col("both") >= MEETINGS)
    pairs = stage(pairs.join(values, "value").join(seen, "word").where(disclosed("seen") >= DISCLOSED), "revealing_pairs")
    wanted = HashFilter(pairs, "word")
    places = stage(find_words(docs, key, text, wanted), "revealing_places")
    words = places.select("version", "word").distinct().groupBy("word").agg(F.count("*").alias("with_word"))
    revealing = pairs.join(words, "word").where(disclosed("with_word") >= DISCLOSED).select("value", "word")
    told = paired(wanted).join(revealing, ["value", "word"], "left_semi").select("version", "word").distinct()
    return places.join(told, ["version", "word"]).select("key", "version", F.inline("places"))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `docs`: `key`, `version`, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_secret.

    `spans` lists kind:start:end (code points, end exclusive) by kind, then start, comma-joined:
    first the patterns' finds, then credentials as kind `secret`, then as kind `word` the words
    anywhere in the text that reveal one of these.
    `base_sha256` digests the patterns' part. NULL and empty texts hold nothing. `version` is a
    hash of the text; rows equal in key and text have equal results.
    """
    found = stage(find_values(docs, key, text), "personal_values")
    words = (
        revealing_words(docs, found, key, text)
        .groupBy(F.col("key").alias("word_key"), F.col("version").alias("word_version"))
        .agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("revealing"))
    )
    rows = found.join(words, F.col("key").eqNullSafe(F.col("word_key")) & (F.col("version") == F.col("word_version")), "left")
    more = F.transform("revealing", lambda w: F.concat(F.lit("word:"), w["begin"], F.lit(":"), w["end"]))
    spans = F.concat_ws(",", F.when(F.col("values") != "", F.col("values")), F.array_join(more, ","))
    return rows.select(F.col("key").alias(key), "version", *[f"n_{kind}" for kind in KINDS], "base_sha256", spans.alias("spans"), "n_secret")


def mask(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with each span of `personal_data` replaced by its kind in square brackets; other columns stay."""
    found = personal_data(docs, key, text).where("spans != ''").select(key, "version", "spans").distinct()
    rows = marked(docs, found, key, text, "left")

    @F.pandas_udf("string")
    def masked(texts, spans):
        return type(texts)([_masked(t, s) for t, s in zip(texts, spans)], dtype=object)

    return rows.select(*[masked(docs[text], found["spans"]).alias(c) if c == text else docs[c] for c in docs.columns])


def _masked(text: str | None, spans: str | None) -> str | None:
    if not text or not spans:
        return text
    at, parts = 0, []
    for begin, end, kind in sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in spans.split(","))):
        if begin >= at:
            parts += [text[at:begin], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]
