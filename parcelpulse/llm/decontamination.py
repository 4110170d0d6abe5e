"""Finding documents that hold benchmark passages, also when their parts are reordered.

Greedy string tiling: the longest run of tokens that a document and a benchmark item share
is marked, then the longest among what is left, and so on. The share of the item's tokens
under such tiles says how much of it the document gives away. Shared runs start from
Karp-Rabin fingerprints of five tokens, on which documents and items are joined; all
longer runs are chains of them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from parcelpulse.llm import textscan as ts
from parcelpulse.llm.hash_filter import HashFilter
from parcelpulse.llm.scans import marked, scan_texts
from parcelpulse.llm.staging import stage

#: Tokens of the shortest run that counts as shared.
RUN = 5
#: Share of an item's tokens that a contaminated document holds.
COVERED = 0.6

_CODE = np.arange(256)
_IN_TOKEN = (_CODE >= 128) | ((_CODE >= 48) & (_CODE <= 57)) | ((_CODE >= 97) & (_CODE <= 122)) | ((_CODE >= 65) & (_CODE <= 90))


def fingerprints(data: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...] = (RUN,)) -> dict[str, np.ndarray]:
    """Row, first token, length and hash of every run of as many tokens as `sizes` says, and the row's token count."""
    starts, ends, rows = ts.runs(_IN_TOKEN[data], offsets)
    hashes = ts.Hasher(data).spans(starts, ends)
    first_token = np.searchsorted(rows, np.arange(len(offsets)))
    found = [ts.shingles(hashes, rows, n) for n in sizes]
    first = np.concatenate([f for _, f in found])
    row = rows[first]
    return {
        "row": row,
        "at": first - first_token[row],
        "run": np.repeat(sizes, [len(f) for _, f in found]),
        "hash": np.concatenate([h for h, _ in found]).view(np.int64),
        "n_tokens": first_token[row + 1] - first_token[row],
    }


def shared_runs(places: list[tuple[np.ndarray, np.ndarray]], run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length, start in the item and start in the document of every longest shared run.

    `places` holds, for each shared run of `run` tokens, where the document and where the item
    have it. Runs are followed along the item, so at no time are all pairs of places held.
    """
    doc_at = {int(j): docs for docs, items in places for j in items}
    none = np.zeros(0, np.int64)
    docs = begins = none
    found, last = [], -1

    def ended(over):
        length = last - begins[over] + run
        found.append((length, begins[over], docs[over] - length + run))

    for j in sorted(doc_at):
        now = np.sort(doc_at[j]).astype(np.int64)
        where = np.minimum(np.searchsorted(now, docs + 1), len(now) - 1)
        goes_on = (now[where] == docs + 1) & (last == j - 1)
        ended(~goes_on)
        begun = np.full(len(now), j, np.int64)
        begun[where[goes_on]] = begins[goes_on]
        docs, begins, last = now, begun, j
    ended(np.ones(len(docs), bool))
    return tuple(np.concatenate(x) for x in zip(*found))


def tiles(places: list[tuple[np.ndarray, np.ndarray]], run: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of a document and an item that share the runs in `places` (see `shared_runs`).

    Returns (length, start in the item, start in the document), longest first; equal lengths
    in item order. No token of either side is in two tiles.
    """
    lengths, item_at, doc_at = shared_runs(places, run)
    order = np.lexsort((doc_at, item_at, -lengths))
    whole = ((-int(lengths[i]), int(item_at[i]), int(doc_at[i])) for i in order)
    parts: list[tuple[int, int, int]] = []
    used_item, used_doc, made = set(), set(), []
    open_tokens = {j + k for _, items in places for j in items.tolist() for k in range(run)}
    following = next(whole, None)
    while open_tokens and (following or parts):
        if parts and (following is None or parts[0] < following):
            length, item, doc = heapq.heappop(parts)
        else:
            (length, item, doc), following = following, next(whole, None)
        free = [item + k not in used_item and doc + k not in used_doc for k in range(-length)]
        if all(free):
            made.append((-length, item, doc))
            used_item.update(range(item, item - length))
            used_doc.update(range(doc, doc - length))
            open_tokens.difference_update(range(item, item - length))
            continue
        begin = None
        for k, is_free in enumerate([*free, False]):
            if is_free and begin is None:
                begin = k
            elif not is_free and begin is not None:
                if k - begin >= run:
                    heapq.heappush(parts, (begin - k, item + begin, doc + begin))
                begin = None
    return made


def shared_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """`key`, `version`, `item`, `n_tiles` and `covered` of each document that shares a run of five tokens with an item.

    `covered` is the share of the item's tokens under tiles. Tokens are runs of letters and
    digits, compared in lower case. An item of fewer than five tokens matches as a whole.
    NULL and empty texts and items match nothing. `version` is a hash of the text: rows
    equal in key and text give one row; so do items equal in key and text.
    """
    lower = lambda df, k, t: df.select(F.col(f"`{k}`").alias("key"), F.xxhash64(f"`{t}`").alias("version"), F.lower(f"`{t}`").alias("text"))
    made = {"at": "int", "run": "int", "hash": "bigint", "n_tokens": "int"}
    every = lambda data, offsets: fingerprints(data, offsets, tuple(range(1, RUN + 1)))
    items = scan_texts(lower(items, item_key, item_text).distinct(), ["key", "version"], "text", made, every)
    items = items.where(F.col("run") == F.least(F.lit(RUN), "n_tokens"))
    items = stage(items.select("hash", "run", "n_tokens", F.struct("key", "version").alias("item"), F.col("at").alias("item_at")), "benchmark_runs")
    sizes = tuple(sorted(r[0] for r in items.select("run").distinct().collect())) or (RUN,)
    known = HashFilter(items, "hash")

    def candidates(data, offsets):
        found = fingerprints(data, offsets, sizes)
        held = known.may_hold(found["hash"])
        return {name: found[name][held] for name in ("row", "at", "hash")}

    # Places meet as lists: a repetitive text and item would make a row of every pair of places.
    seeds = scan_texts(lower(docs, key, text), ["key", "version"], "text", {"at": "int", "hash": "bigint"}, candidates)
    seeds = seeds.groupBy("key", "version", "hash").agg(F.collect_set("at").alias("doc_at"))
    lists = items.groupBy("hash", "run", "n_tokens", "item").agg(F.collect_set("item_at").alias("item_at"))
    pairs = (
        seeds.join(lists, "hash").groupBy("key", "version", "item", "n_tokens", "run")
        .agg(F.collect_list(F.struct("doc_at", "item_at")).alias("shared"))
    )

    def tile(batches):
        for batch in batches:
            found = []
            for shared, run in zip(batch.column("shared"), batch.column("run").to_pylist()):
                found.append(tiles([(p["doc_at"].values.to_numpy(), p["item_at"].values.to_numpy()) for p in shared], run))
            lengths = pa.array([sum(t[0] for t in x) for x in found], pa.int32())
            covered = pc.divide(lengths.cast(pa.float64()), batch.column("n_tokens").cast(pa.float64()))
            columns = [batch.column("key"), batch.column("version"), batch.column("item"), pa.array(map(len, found), pa.int32()), covered]
            yield pa.RecordBatch.from_arrays(columns, ["key", "version", "item", "n_tiles", "covered"])

    schema = pairs.select("key", "version", "item", F.lit(0).alias("n_tiles"), F.lit(0.0).alias("covered")).schema
    tiled = pairs.mapInArrow(tile, schema)
    return tiled.select(F.col("key").alias(key), "version", F.col("item.key").alias("item"), "n_tiles", "covered")


def contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document of which some item is covered to 60% or more: the item covered most.

    Columns: `key`, `version`, `item`, `n_tiles`, `covered`, and `n_items`, the number of
    such items. Of items covered equally, the smallest key is named.
    """
    found = shared_passages(docs, items, key, text, item_key, item_text).where(F.col("covered") >= COVERED)
    best = F.min_by(F.struct("item", "n_tiles", "covered"), F.struct(-F.col("covered"), "item"))
    return found.groupBy(key, "version").agg(best.alias("best"), F.count("*").alias("n_items")).select(key, "version", "best.*", "n_items")


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of `docs`, unchanged, that `contaminated` doesn't name. Rows with a NULL text stay."""
    return marked(docs, contaminated(docs, items, key, text, item_key, item_text), key, text, "left_anti")
