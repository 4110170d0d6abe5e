"""Word phrases that stand together more often than their parts suggest.

Frequent phrases are found by Toivonen's method. A sample proposes frequent phrases. One pass
over all texts then counts, exactly, every proposed phrase and the proposals' border: phrases
that weren't proposed though all their parts were. Where the border turns out frequent after
all, the sample missed something, and a further pass counts all phrases, of any length, that
this makes possible. Nothing can be missing then, so the result is the same for any sample.

These passes count hashes, which is cheap. They can only count too many, so the phrases they
find are counted once more by their text. Filters of fixed size tell the passes what to count;
an overfull filter costs time, never a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from parcelpulse.llm import textscan as ts
from parcelpulse.llm.hash_filter import HashFilter
from parcelpulse.llm.staging import stage

LONGEST = 3
#: Share of the texts that proposes phrases, and how often it must hold a phrase to propose it.
#: One that occurs 10 times in as many texts is proposed with a probability of 0.62.
SAMPLE, SAMPLE_COUNT = 0.3, 3
#: This many phrases, repeats included, are counted together before they leave a task.
_TOGETHER = 1 << 21
#: Counts leave a task in batches of so many rows, as Spark holds each batch outside its heap.
_BATCH_ROWS = 1 << 16
_PARTS = 64

_ODD = np.uint64(1)
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_APART = _BREAK | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Block:
    """The words of some texts, each followed by one space, and the hashes of their phrases."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lang: np.ndarray):
        data = _LOWER[data]
        apart = _APART[data]
        starts, ends, rows = ts.runs(~apart, offsets)
        self.row = rows
        piece = np.cumsum(_BREAK[data])[starts]
        new = (np.diff(rows, prepend=-1) != 0) | (np.diff(piece, prepend=-1) != 0)
        self.piece = np.cumsum(new)
        self.words = ts.Hasher(data).whole(starts, ends) ^ lang[rows]
        self.starts = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        self.text = np.full(self.starts[-1], 32, np.uint8)
        letters = np.ones(len(self.text), bool)
        letters[self.starts[1:] - 1] = False
        self.text[letters] = data[~apart]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every phrase of this many words, repeats included."""
        return ts.shingles(self.words, self.piece, size)

    def spell(self, first: np.ndarray, size: int) -> pa.Array:
        """The phrases that begin at these words."""
        begin = self.starts[first]
        length = np.maximum(self.starts[first + size] - 1 - begin, 0)
        offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
        # One place per letter, the largest array here, so it has 32 bits and is made only once.
        place = np.repeat((begin - offsets[:-1]).astype(np.int32), length)
        place += np.arange(offsets[-1], dtype=np.int32)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(self.text[place]))


def _either(filters: list[HashFilter], hashes: np.ndarray) -> np.ndarray:
    return np.logical_or.reduce([f.may_hold(hashes) for f in filters]) if filters else np.zeros(len(hashes), bool)


def _blocks(batches, block_bytes: int = ts.BLOCK_BYTES):
    for batch, data, offsets in ts.blocks(batches, "text", block_bytes):
        yield batch, _Block(data, offsets, batch.column("lang_hash").to_numpy().view(np.uint64))


def _count_hashes(texts: DataFrame, longest: int, known: list[HashFilter]) -> DataFrame:
    """`hash` and `n` of phrases of up to `longest` words; hashes of LONGEST words are odd, others even.

    Without filters every phrase is counted. With one, so are all single words, and the
    longer phrases whose parts (the phrase without its last and without its first word) it
    may hold. With two, all phrases are counted that the second one makes possible: those
    whose parts either filter may hold or are counted themselves, unless the first sufficed.
    """

    def run(batches):
        for hashes in _gathered(phrases(block) for _, block in _blocks(batches, ts.BLOCK_BYTES // 4)):
            yield from _counted(hashes)
            del hashes

    def phrases(block):
        hashes, begins = block.phrases(1)
        found = [] if known[1:] else [hashes & ~_ODD]
        usable, sufficed = _either(known, hashes), _either(known[:1], hashes)
        for size in range(2, longest + 1):
            hashes, first = block.phrases(size)
            left = np.searchsorted(begins, first)
            new = np.ones(len(first), bool)
            if known and len(first):
                new = usable[left] & usable[left + 1]
            if known[1:] and len(first):
                new &= ~(sufficed[left] & sufficed[left + 1])
            found.append(hashes[new] & ~_ODD | np.uint64(size == LONGEST))
            if size < longest:
                usable, sufficed, begins = _either(known, hashes), _either(known[:1], hashes), first
                if known[1:]:
                    usable |= new
        return found

    return texts.mapInArrow(run, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _gathered(lists):
    """The arrays of several lists joined, about _TOGETHER values at a time; none is kept after it is handed out."""

    def joined():
        values = np.concatenate(held)
        held.clear()
        return values

    held = []
    for arrays in lists:
        held += arrays
        if sum(map(len, held)) > _TOGETHER:
            yield joined()
    if held:
        yield joined()


def _counted(hashes: np.ndarray):
    """Batches of the distinct hashes, each with its number; sorts `hashes` in place."""
    hashes.sort()
    first = np.flatnonzero(np.concatenate([np.ones(min(len(hashes), 1), bool), hashes[1:] != hashes[:-1]]))
    for at in range(0, len(first), _BATCH_ROWS):
        begins = first[at : at + _BATCH_ROWS + 1]
        n = np.diff(begins, append=len(hashes))[:_BATCH_ROWS]
        found = hashes[begins[:_BATCH_ROWS]].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["hash", "n"])


def _missed(phrases: DataFrame, known: list[HashFilter]) -> DataFrame:
    """Hashes of phrases that longer ones may hold and that no filter knows."""

    def run(batches):
        for batch in batches:
            hashes = batch.column("hash").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(hashes[~_either(known, hashes)])], ["hash"])

    return phrases.where(F.col("hash") % 2 == 0).select("hash").mapInArrow(run, "hash bigint")


def _count_texts(texts: DataFrame, wanted: HashFilter) -> DataFrame:
    """`lang`, `phrase` and `n` of the phrases that the filter may hold, and of the phrase of no words."""

    def found(batch, block):
        lang_hash = batch.column("lang_hash").to_numpy().view(np.uint64)
        for size in range(LONGEST + 1):
            hashes, first = block.phrases(size) if size else (lang_hash[block.row], np.arange(len(block.row)))
            if size:
                held = wanted.may_hold(hashes)
                hashes, first = hashes[held], first[held]
            _, where, n = np.unique(hashes, return_index=True, return_counts=True)
            at = first[where]
            columns = [batch.column("lang").take(pa.array(block.row[at])), block.spell(at, size), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    def joined(parts):
        total = pa.Table.from_batches(parts).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        parts.clear()
        return total.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"]).to_batches(_BATCH_ROWS)

    def run(batches):
        parts = []
        for batch, block in _blocks(batches, ts.BLOCK_BYTES // 2):
            parts.extend(found(batch, block))
            if sum(map(len, parts)) > _TOGETHER // 4:
                yield from joined(parts)
        if parts:
            yield from joined(parts)

    return texts.mapInArrow(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, at_least: int = 10, text: str = "text", lang: str = "lang", seed: int = 0) -> DataFrame:
    """`lang`, `phrase`, `size` and `n` of every phrase of up to LONGEST words that occurs `at_least` times.

    Words are split at blanks and tabs, and no phrase crosses `.,;:!?` or a line's end. A-Z
    count as a-z. Overlapping occurrences all count, and so do those in repeated rows. A NULL
    language is `und`; NULL and empty texts hold no words. The phrase of size 0 has the number
    of all words of its language. `seed` chooses the sample and has no influence on the result.
    """
    name = F.coalesce(F.col(f"`{lang}`"), F.lit("und"))
    texts = docs.select(name.alias("lang"), F.col(f"`{text}`").alias("text"), F.xxhash64(name).alias("lang_hash"))
    proposed = _count_hashes(texts.where(F.rand(seed) < SAMPLE), LONGEST - 1, []).where(F.col("n") >= SAMPLE_COUNT)
    known = [HashFilter(proposed, "hash")]
    enough = F.col("n") >= at_least
    found = stage(_count_hashes(texts, LONGEST, known).where(enough), "frequent_phrase_hashes")
    missed = _missed(found, known)
    if not missed.isEmpty():
        known.append(HashFilter(missed, "hash"))
        found = found.union(stage(_count_hashes(texts, LONGEST, known).where(enough), "frequent_phrase_hashes"))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return stage(_count_texts(texts, HashFilter(found, "hash")).where(enough).withColumn("size", size), "frequent_phrases")


def _words(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def collocations(docs: DataFrame, at_least: int = 10, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The `top` phrases of each language whose words attract each other most.

    Cutting a phrase that occurs a times into parts that occur l and r times gives the score
    floor(1000000 * a * a / (l * r)); the cut with the lowest score counts, the first of equals.
    A phrase is left out if a longer frequent one holds it and occurs half as often or more.
    Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (all words of the language) and `score`,
    ranked by score, then a, then phrase. See `frequent_phrases` for what counts as a phrase.
    """
    found = frequent_phrases(docs, at_least, text, lang)
    counts = found.where("size > 0").select("lang", "phrase", "n")
    phrases = found.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: _words(i, k))))
    holders = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(holders, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a")

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", _words(1, F.col("cut")).alias("left"), _words(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    wide = {c: F.col(c).cast("decimal(38,0)") for c in "alr"}
    score = F.call_function("div", 1000000 * wide["a"] * wide["a"], wide["l"] * wide["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    scored = scored.select("lang", "phrase", "a", "least.l", "least.r", "least.score")
    # A language's phrases are first ranked in parts, so that its last task sees few of them.
    part = W.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(_PARTS))).orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(order).cast("bigint"))
    totals = found.where("size = 0").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
