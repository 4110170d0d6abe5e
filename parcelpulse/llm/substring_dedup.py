"""Removing every long byte string that occurs twice anywhere in a corpus.

A byte goes if any 200-byte string around it also starts elsewhere, in another text or in
the same one. Comparing all 200-byte strings of a corpus would mean shuffling many times its
size, so they are compared in three steps, each over what the one before left open:

1. Each 200-byte string has an anchor, the 100-byte string inside it with the least hash.
   Equal strings have equal anchors; strings whose anchor occurs once are unique.
2. Neighbouring strings with one anchor form a stretch. All strings of a stretch that occurs
   twice as a whole repeat. This settles all but the borders of repeated passages.
3. Of stretches that share an anchor but differ, the single 200-byte strings are compared.

Every step groups by a 64-bit hash and counts, so a passage that a third of all texts hold is
summed up before it is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from parcelpulse.llm import textscan as ts
from parcelpulse.llm.hash_filter import HashFilter
from parcelpulse.llm.scans import scan_texts
from parcelpulse.llm.staging import stage

LENGTH = 200
ANCHOR = 100
_REACH = LENGTH - ANCHOR + 1


def _slide(values: np.ndarray, width: int, choose) -> np.ndarray:
    """choose(values[i], ..., values[i + width - 1]) for every i that has so many."""
    done, size = values, 1
    while 2 * size <= width:
        done, size = choose(done[:-size], done[size:]), 2 * size
    return choose(done[: len(values) - width + 1], done[width - size :][: len(values) - width + 1])


class Stretches:
    """Anchors and stretches of a block of texts. Positions are bytes of the block."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.hasher, self.offsets = ts.Hasher(data), offsets
        n = len(data) - LENGTH + 1
        self.first = self.last = self.anchor = self.places = self.values = np.zeros(0, np.int64)
        if n <= 0:
            return
        grams = self.hasher.every(ANCHOR)
        least = _slide(grams, _REACH, np.minimum)
        inside = np.zeros(n + 1, np.int32)  # strings that end within their text
        ends = np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])
        np.add.at(inside, np.minimum(offsets[:-1], n), 1)
        np.add.at(inside, np.minimum(ends, n), -1)
        inside = np.cumsum(inside[:-1]) > 0
        border = np.ones(n, bool)
        border[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
        border[offsets[:-1][offsets[:-1] < n]] = True
        first = np.flatnonzero(border)
        last = np.concatenate([first[1:], [n]]) - 1
        kept = inside[first]
        self.first, self.last = first[kept], last[kept]
        # Least hashes are all small; filters need values that are spread evenly.
        self.anchor = ts.mix(least[self.first])
        # Where the anchors stand: no string around such a place has a smaller one.
        padded = np.concatenate([np.zeros(_REACH - 1, np.uint64), np.where(inside, least, 0).astype(np.uint64), np.zeros(_REACH - 1, np.uint64)])
        self.places = np.flatnonzero(_slide(padded, _REACH, np.maximum) == grams)
        self.values = ts.mix(grams[self.places])

    def doubled(self) -> np.ndarray:
        """Stretches that hold their anchor more than once, and so may repeat within themselves."""
        low = np.searchsorted(self.places, self.first)
        count = np.searchsorted(self.places, self.last + _REACH) - low
        owner = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + low[owner]
        same = self.values[inner] == self.anchor[owner]
        return np.bincount(owner[same], minlength=len(count)) > 1

    def describe(self, chosen: np.ndarray) -> dict[str, np.ndarray]:
        first, last = self.first[chosen], self.last[chosen]
        row = ts.rows_of(first, self.offsets)
        return {"row": row, "begin": first - self.offsets[row], "n": last - first + 1, "stretch": self.hasher.spans(first, last + LENGTH).view(np.int64)}


def _place(row_id, begin):
    """A number for a place in the corpus, alike for columns and for arrays. Its high bits, which filters use, tell places apart."""
    if isinstance(row_id, str):
        return F.col(row_id).bitwiseXOR(F.shiftleft(F.col(begin).cast("bigint"), 38))
    return row_id ^ (begin.astype(np.int64) << 38)


def repeated_spans(rows: DataFrame) -> DataFrame:
    """`key`, `version`, `begin`, `end` of byte spans that together are all that repeats. `rows`: key, version, text."""
    rows = rows.withColumn("row_id", F.xxhash64("key", "version"))

    def anchors(data, offsets):
        found = Stretches(data, offsets)
        return {"row": ts.rows_of(found.places, offsets), "anchor": found.values.view(np.int64)}

    twice = scan_texts(rows, [], "text", {"anchor": "bigint"}, anchors).groupBy("anchor").count().where("count > 1")
    shared = HashFilter(twice, "anchor")

    def stretches(data, offsets):
        found = Stretches(data, offsets)
        doubled = found.doubled()
        chosen = np.flatnonzero(shared.may_hold(found.anchor)) if len(found.anchor) else np.zeros(0, int)
        return found.describe(chosen) | {"anchor": found.anchor[chosen].view(np.int64), "doubled": doubled[chosen]}

    made = {"begin": "int", "n": "int", "stretch": "bigint", "anchor": "bigint", "doubled": "boolean"}
    all_stretches = stage(scan_texts(rows, ["key", "version", "row_id"], "text", made, stretches), "repeat_stretches")

    # One place for each different stretch stands for all of them.
    kinds = all_stretches.groupBy("stretch").agg(
        F.count("*").alias("times"), F.min("anchor").alias("anchor"), F.max("doubled").alias("doubled"), F.min(_place("row_id", "begin")).alias("place")
    )
    kinds = stage(kinds, "repeat_kinds")
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("doubled").alias("any_doubled")).where("kinds > 1 OR any_doubled")
    sampled = HashFilter(kinds.join(several, "anchor").select("place"), "place")

    def strings(wanted=None):
        """The hash of every string of the sampled stretches; with `wanted`, only of those, and where they are."""

        def scan(batches):
            for batch, data, offsets in ts.blocks(batches, "text"):
                found = Stretches(data, offsets)
                if not len(found.first):
                    continue
                about = found.describe(np.arange(len(found.first)))
                places = _place(batch.column("row_id").to_numpy()[about["row"]], about["begin"])
                chosen = np.flatnonzero(shared.may_hold(found.anchor) & sampled.may_hold(places))
                n = about["n"][chosen]
                offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = np.repeat(found.first[chosen], n) + offset
                columns = [found.hasher.spans(at, at + LENGTH).view(np.int64)]
                if wanted:
                    held = wanted.may_hold(columns[0])
                    columns = [c[held] for c in (*columns, np.repeat(about["stretch"][chosen], n), offset.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["string", "stretch", "offset"][: len(columns)])

        schema = "string bigint, stretch bigint, offset int" if wanted else "string bigint"
        return rows.select("row_id", "text").mapInArrow(scan, schema)

    again = stage(strings().groupBy("string").count().where("count > 1").select("string"), "repeat_strings")
    inner = strings(HashFilter(again, "string")).join(again, "string").groupBy("stretch").agg(F.collect_set("offset").alias("offsets"))

    def in_runs(batches):
        for batch in batches:
            runs = []
            for offsets in batch.column("offsets"):
                at = np.sort(offsets.values.to_numpy())
                new = np.flatnonzero(np.diff(at, prepend=-2) > 1)
                runs.append([{"begin": a, "end": b} for a, b in zip(at[new].tolist(), at[np.append(new[1:], len(at)) - 1].tolist())])
            yield pa.RecordBatch.from_arrays([batch.column("stretch"), pa.array(runs, run_type)], ["stretch", "runs"])

    run_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
    inner = inner.mapInArrow(in_runs, "stretch bigint, runs array<struct<begin: int, end: int>>")
    kinds = kinds.select("stretch", "times").join(inner, "stretch", "left").where("times > 1 OR runs IS NOT NULL")
    whole = F.array(F.struct(F.lit(0).alias("begin"), (F.col("n") - 1).alias("end")))
    found = all_stretches.join(kinds, "stretch").select("key", "version", F.col("begin").alias("at"), F.inline(F.when(F.col("times") > 1, whole).otherwise(F.col("runs"))))
    return found.select("key", "version", (F.col("at") + F.col("begin")).alias("begin"), (F.col("at") + F.col("end") + LENGTH).alias("end"))


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Maximal runs covered by spans (rows of begin, end); spans that touch are one run."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.column_stack([spans[new, 0], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(spans) - 1]])]])


def drop_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `docs`: `key`, `n_bytes`, `n_removed`, `n_spans`, and `kept`, the bytes that stay.

    `kept` may cut a character in two. `n_spans` counts maximal removed runs. A NULL text is
    empty; texts under 200 bytes lose nothing. Repeated rows are copies of each other and
    lose all text of 200 bytes or more.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("version"), F.col(f"`{text}`").alias("text"))
    spans = repeated_spans(rows).groupBy(F.col("key").alias("span_key"), F.col("version").alias("span_version"))
    spans = spans.agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    rows = rows.join(spans, F.col("key").eqNullSafe(F.col("span_key")) & (F.col("version") == F.col("span_version")), "left")

    def cut(batches):
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
                data, gone = text.as_py() or b"", np.zeros((0, 2), np.int64)
                if spans.is_valid:
                    gone = merge_spans(np.column_stack([spans.values.field(i).to_numpy() for i in range(2)]))
                ends = [0, *gone[:, 1].tolist()]
                sizes.append(len(data))
                removed.append(int((gone[:, 1] - gone[:, 0]).sum()))
                runs.append(len(gone))
                kept.append(b"".join(data[a:b] for a, b in zip(ends, [*gone[:, 0].tolist(), len(data)])))
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, (sizes, removed, runs)), pa.array(kept, pa.binary())], names)

    names = ["key", "n_bytes", "n_removed", "n_spans", "kept"]
    schema = f"key {docs.schema[key].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return rows.select("key", "text", "spans").mapInArrow(cut, schema).withColumnRenamed("key", key)
