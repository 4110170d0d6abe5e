"""Removing passages that documents share.

Each text is cut into chunks of lines at places that the lines themselves determine: a
rolling hash over neighbouring line hashes ends a chunk. A line added or lost in one copy
of a passage therefore moves only the border next to it, and the rest still matches.

A short passage may hold no two borders, and a long one reaches beyond its outer borders.
So each line also begins a short chunk, which ends where its lines reach 50 words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from parcelpulse.llm import textscan as ts
from parcelpulse.llm.hash_filter import HashFilter
from parcelpulse.llm.scans import scan_texts

#: A chunk ends after one line in so many, on average.
LINES_PER_CHUNK = 4
#: Neighbouring lines of so many words together are a passage. A single line of so many always is a chunk of its own.
PASSAGE_WORDS = 50


def line_chunks(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Row, byte span within the row, and hash of every chunk with two lines that have words, or a long one.

    Chunks may overlap; no two have the same span.
    """
    starts, ends, rows = ts.lines(data, offsets)
    hasher = ts.Hasher(data)
    hashes = hasher.spans(starts, ends)
    word_starts = ts.words(data, offsets)[0]
    n_words = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
    long_line = n_words >= PASSAGE_WORDS
    before = np.concatenate([hashes[:1], hashes[:-1]])
    with np.errstate(over="ignore"):
        last = ts.mix(before * np.uint64(3) + hashes) % np.uint64(LINES_PER_CHUNK) == 0
    last |= long_line
    last[:-1] |= long_line[1:] | (rows[1:] != rows[:-1])
    last[-1:] = True
    final = np.flatnonzero(last)
    first = np.concatenate([[0], final[:-1] + 1]).astype(int)
    full = np.concatenate([[0], np.cumsum(n_words > 0)])
    wanted = (full[final + 1] - full[first] >= 2) | long_line[final]
    short_first, short_final = short_chunks(n_words, rows, long_line)
    first, final = np.concatenate([first[wanted], short_first]), np.concatenate([final[wanted], short_final])
    first, final = np.divmod(np.unique(first * len(rows) + final), max(len(rows), 1))
    row = rows[first]
    begin, end = starts[first], ends[final]
    return {"row": row, "begin": begin - offsets[row], "end": end - offsets[row], "hash": hasher.spans(begin, end).view(np.int64)}


def short_chunks(n_words: np.ndarray, rows: np.ndarray, long_line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of the shortest run of 50 words from each line with words on, without long lines."""
    words = np.concatenate([[0], np.cumsum(n_words)])
    n_long = np.concatenate([[0], np.cumsum(long_line)])
    first = np.flatnonzero(n_words > 0)
    final = np.searchsorted(words, words[first] + PASSAGE_WORDS) - 1
    inside = final < len(rows)
    first, final = first[inside], final[inside]
    wanted = (rows[final] == rows[first]) & (n_long[final + 1] == n_long[first])
    return first[wanted], final[wanted]


def repeated_chunks(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`key`, `version`, `begin` and `end` (bytes) of every chunk that an earlier place holds too.

    Earlier means a smaller key (NULL first), or further up in the same text. `version` is a
    hash of the text, so rows with one key but other texts stay apart; rows equal in both
    count as one document. Candidates found by hash are compared byte for byte.
    """
    docs = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("version"), F.col(f"`{text}`").alias("text"))

    def hashes(data, offsets):
        chunks = line_chunks(data, offsets)
        return {"row": chunks["row"], "hash": chunks["hash"]}

    twice = scan_texts(docs, [], "text", {"hash": "bigint"}, hashes).groupBy("hash").count().where("count > 1")
    shared = HashFilter(twice, "hash")

    def candidates(data, offsets):
        chunks = line_chunks(data, offsets)
        found = shared.may_hold(chunks["hash"])
        chunks = {name: values[found] for name, values in chunks.items()}
        at = offsets[chunks["row"]]
        chunks["bytes"] = [data[a:b].tobytes() for a, b in zip(at + chunks["begin"], at + chunks["end"])]
        return chunks

    made = {"begin": "bigint", "end": "bigint", "hash": "bigint", "bytes": "binary"}
    chunks = scan_texts(docs, ["key", "version"], "text", made, candidates)
    place = F.struct("key", "version", "begin")
    first = chunks.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("place"), F.min_by("bytes", place).alias("kept"))
    found = chunks.join(first.where("n > 1"), "hash").where((place != F.col("place")) & (F.col("bytes") == F.col("kept")))
    return found.select(F.col("key").alias(key), "version", "begin", "end")


def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without their byte spans, which may overlap, and the line feed after each; texts without spans stay as they are."""
    made = []
    for text, cuts in zip(texts.cast(pa.binary()), spans):
        if cuts.is_valid and text.is_valid:
            data, at, parts = text.as_py(), 0, []
            for begin, end in sorted((c["begin"], c["end"]) for c in cuts.as_py()):
                parts.append(data[at:begin])
                at = max(at, end + 1)
            made.append(b"".join(parts) + data[at:])
        else:
            made.append(text.as_py())
    return pa.array(made, pa.binary()).cast(pa.string())


def drop_repeated_chunks(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`docs` with every chunk removed that an earlier document, or an earlier place in the text, holds too.

    A chunk is at least two lines with words, or one line of 50 words or more; the first
    holder keeps it. Neighbouring whole lines of 50 words or more that occur twice thus go. All rows and columns stay, in the given order; a text may become
    empty, and a NULL text stays NULL.
    """
    gone = repeated_chunks(docs, key, text).groupBy(F.col(key).alias("cut_key"), "version").agg(F.collect_set(F.struct("begin", "end")).alias("cuts"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    same = F.col("key").eqNullSafe(F.col("cut_key")) & (F.xxhash64("text") == F.col("version"))
    rows = rows.join(gone, same, "left").select("doc", "text", "cuts")

    def apply(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), cut(batch.column(1), batch.column(2))], ["doc", "text"])

    rows = rows.mapInArrow(apply, rows.select("doc", "text").schema)
    return rows.select(*[F.col("text").alias(c) if c == text else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
