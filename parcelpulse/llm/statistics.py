"""Counts over whole texts that quality rules and the quality classifier share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from parcelpulse.llm import textscan as ts
from parcelpulse.llm.scans import scan_texts

#: What is counted in each text. `n_dup_lines`: lines with a word that equal an earlier line.
#: `n_repeat_words`: words in any three-word run that the text holds twice or more.
#: `n_short_words`: words of up to SHORT_WORD_BYTES that don't start with a punctuation mark.
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_closed_lines",
    "n_upper", "n_lower", "n_digits", "n_marks", "n_short_words", "n_capital_words", "n_distinct_words",
)

_CODE = np.arange(256)
_SYMBOL = np.isin(_CODE, list(b"#*$%&|<>"))
_UPPER, _LOWER, _DIGIT = (_CODE >= 65) & (_CODE <= 90), (_CODE >= 97) & (_CODE <= 122), (_CODE >= 48) & (_CODE <= 57)
_MARK = (_CODE > 32) & (_CODE < 127) & ~_UPPER & ~_LOWER & ~_DIGIT
_CLOSING = np.isin(_CODE, list(b".!?:;\"'"))
SHORT_WORD_BYTES = 3


def count_texts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of COUNTS for each text of a block."""
    n = len(offsets) - 1
    starts, ends, rows = ts.words(data, offsets)
    hasher = ts.Hasher(data)
    hashes = hasher.whole(starts, ends)
    in_word = np.zeros(len(data) + 1, np.int32)
    in_word[starts] = 1
    in_word[ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int32).astype(bool)
    tally = lambda index: np.bincount(index, minlength=n)

    triples, first = ts.shingles(hashes, rows, 3)
    _, shared = ts.repeated(triples, rows[first])
    in_repeat = np.zeros(len(starts), bool)
    for k in range(3):
        in_repeat[first[shared] + k] = True

    line_starts, line_ends, line_rows = ts.lines(data, offsets)
    words_before = np.searchsorted(starts, [line_starts, line_ends])
    full = words_before[1] > words_before[0]
    line_starts, line_ends, line_rows = line_starts[full], line_ends[full], line_rows[full]
    again, _ = ts.repeated(hasher.whole(line_starts, line_ends), line_rows)
    last_byte = data[ends[words_before[1][full] - 1] - 1] if full.any() else np.zeros(0, np.uint8)
    seen, _ = ts.repeated(hashes, rows)
    return {
        "n_words": tally(rows),
        "word_chars": ts.per_row(in_word & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": ts.per_row(_SYMBOL[data], offsets),
        "n_dup_lines": tally(line_rows[again]),
        "n_repeat_words": tally(rows[in_repeat]),
        "n_lines": tally(line_rows),
        "n_closed_lines": tally(line_rows[_CLOSING[last_byte]]),
        "n_upper": ts.per_row(_UPPER[data], offsets),
        "n_lower": ts.per_row(_LOWER[data], offsets),
        "n_digits": ts.per_row(_DIGIT[data], offsets),
        "n_marks": ts.per_row(_MARK[data], offsets),
        "n_short_words": tally(rows[(ends - starts <= SHORT_WORD_BYTES) & ~_MARK[data[starts]]]),
        "n_capital_words": tally(rows[_UPPER[data[starts]]]),
        "n_distinct_words": tally(rows[~seen]),
    }


def text_counts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` of every row, and the counts of its whole text.

    A NULL or empty text counts 0 everywhere. Rows are neither dropped nor merged.
    """
    return scan_texts(docs, keep, text, {c: "bigint" for c in COUNTS}, count_texts)


def word_counts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` of every row, and `n_words` of its whole text (NULL text: 0)."""

    def count(data, offsets):
        return {"n_words": np.bincount(ts.words(data, offsets)[2], minlength=len(offsets) - 1)}

    return scan_texts(docs, keep, text, {"n_words": "bigint"}, count)
