"""Near-duplicate documents: a similarity join on sets of five-word shingles.

The join follows chosen paths. Every distinct set is embedded as a list of min-wise sampled
tokens, of which two sets share a part equal to their Jaccard similarity. A run splits all
sets by one sampled token, splits every large bucket by a further one, and so on; sets in
a small bucket are compared with each other. Similar sets part ways in some runs but
hardly in all, so the number of runs sets the recall; sets split more often get more runs. Sets linked this way, directly or
through others, form candidate groups, inside which every pair is then compared exactly
on whole texts. Links are counted there, not written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from parcelpulse.llm import textscan as ts
from parcelpulse.llm.components import components
from parcelpulse.llm.scans import marked, scan_texts
from parcelpulse.llm.staging import stage

WORDS = 5
#: Two sets are linked from a similarity of LINKED[0] / LINKED[1] on.
LINKED = (4, 5)
SAMPLES = 64
#: Share of the pairs at the least similarity that some run must bring together, however often it splits.
RECALL = 0.999
LEAST_RUNS = 16
DEPTH = 6
#: Buckets of up to so many sets are compared within.
SMALL = 128
#: Sampled tokens that sets must share to be candidates: 5 standard deviations below the expected number.
SHARED = round(SAMPLES * 0.8 - 5 * (SAMPLES * 0.8 * 0.2) ** 0.5)
#: Sets of a candidate group are compared block by block.
BLOCK = 256

_SCALES = np.random.default_rng(5).integers(0, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def runs_for(depth: int) -> int:
    """Runs of `depth` splits that reach RECALL. A pair shares a binomial number of its samples, and a run needs `depth` of them."""
    similar = LINKED[0] / LINKED[1]
    weights = np.array([comb(SAMPLES, n) * similar**n * (1 - similar) ** (SAMPLES - n) for n in range(SAMPLES + 1)])
    parted = np.array([1 - comb(n, depth) / comb(SAMPLES, depth) for n in range(SAMPLES + 1)])
    runs = LEAST_RUNS
    while weights @ parted**runs > 1 - RECALL:
        runs += 1
    return runs


#: Runs for sets that are split once, twice and so on.
RUNS = [runs_for(depth) for depth in range(1, DEPTH + 1)]
_PATHS = [np.random.default_rng(r).permutation(SAMPLES)[:DEPTH].tolist() for r in range(RUNS[-1])]


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their rows, in row order. A text of under five words is one shingle."""
    starts, ends, rows = ts.words(data, offsets)
    hashes = ts.Hasher(data).spans(starts, ends)
    found, first = ts.shingles(hashes, rows, WORDS)
    found_rows = rows[first]
    n_words = np.bincount(rows, minlength=len(offsets) - 1)
    for n in range(1, WORDS):
        short, first = ts.shingles(hashes, rows, n)
        whole = n_words[rows[first]] == n
        found, found_rows = np.concatenate([found, short[whole]]), np.concatenate([found_rows, rows[first[whole]]])
    order = np.lexsort((found, found_rows))
    found, found_rows = found[order], found_rows[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (found_rows[1:] != found_rows[:-1])
    return found[new], found_rows[new]


def sketch(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
    """For each text its set's 128-bit name and the set's sampled tokens; both NULL without words."""
    hashes, rows = shingle_sets(data, offsets)
    row, begins = np.unique(rows, return_index=True)
    names, samples = np.zeros((2, len(offsets) - 1), np.int64), np.zeros((len(offsets) - 1, SAMPLES), np.int32)
    wordless = np.ones(len(offsets) - 1, bool)
    wordless[row] = False
    if len(row):
        with np.errstate(over="ignore"):
            for k in range(2):
                names[k, row] = np.add.reduceat(ts.mix(hashes + np.uint64(k + 1)), begins).view(np.int64)
            for k, scale in enumerate(_SCALES):
                samples[row, k] = np.minimum.reduceat(((hashes * scale) >> np.uint64(32)).astype(np.uint32), begins).view(np.int32)
    ends = np.arange(len(offsets), dtype=np.int32) * SAMPLES
    return {
        "set": pa.StructArray.from_arrays([pa.array(n) for n in names], ["x", "y"], mask=pa.array(wordless)),
        "samples": pa.ListArray.from_arrays(pa.array(ends), pa.array(samples.ravel())),
    }


def groups(batches, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of each value of `column` together; the batches must come sorted by it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(column).to_numpy()
        borders = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])
        for begin, end in zip(borders[:-1], borders[1:]):
            if waiting and begin == 0 and waiting[-1].column(column)[0].as_py() != values[0]:
                yield pa.concat_batches(waiting)
                waiting = []
            elif begin:
                yield pa.concat_batches(waiting) if len(waiting) > 1 else waiting[0]
                waiting = []
            waiting.append(batch.slice(begin, end - begin))
    if waiting:
        yield pa.concat_batches(waiting)


def forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of links that connect what the symmetric matrix `linked` connects, fewer than it has rows."""
    free = np.ones(len(linked), bool)
    a, b = [], []
    for root in range(len(linked)):
        if free[root]:
            free[root] = False
            front = [root]
            while front:
                at = front.pop()
                new = np.flatnonzero(linked[at] & free)
                free[new] = False
                a.extend([at] * len(new))
                b.extend(new.tolist())
                front.extend(new.tolist())
    return np.array(a, np.int64), np.array(b, np.int64)


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (`a`, `b`) between sets that probably are similar, enough to connect all such sets. `sets`: `set`, `samples`."""

    def started(sets: DataFrame, first: int, end: int) -> DataFrame:
        paths = [F.struct(F.lit(r).alias("run"), F.array(*[F.col("samples")[p] for p in _PATHS[r]]).alias("path")) for r in range(first, end)]
        return sets.select("set", F.explode(F.array(*paths)).alias("at")).select("set", "at.*")

    rows, small = started(sets, 0, RUNS[0]), []
    for depth in range(1, DEPTH + 1):
        if depth > 1 and RUNS[depth - 1] > RUNS[depth - 2]:
            crowded = sets.join(rows.select("set").distinct(), "set", "left_semi")
            rows = rows.union(started(crowded, RUNS[depth - 2], RUNS[depth - 1]))
        rows = rows.withColumn("node", F.xxhash64("run", F.slice("path", 1, depth)))
        sizes = rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        rows = stage(rows.join(sizes, "node"), "jaccard_buckets")
        small.append(rows.where(F.col("n") <= SMALL).select("node", "set"))
        rows = rows.where(F.col("n") > SMALL).drop("node", "n")
        if rows.isEmpty():
            break
    # Sets that still share a large bucket have DEPTH sampled tokens in common: all are candidates.
    rows = rows.withColumn("node", F.xxhash64("run", "path"))
    centres = rows.groupBy("node").agg(F.min("set").alias("b"))
    links = rows.join(centres, "node").select(F.col("set").alias("a"), "b")

    def compare(batches):
        for bucket in groups(batches, "node"):
            samples = bucket.column("samples").flatten().to_numpy().reshape(-1, SAMPLES)
            shared = np.zeros((len(samples), len(samples)), np.uint8)
            for column in samples.T:
                shared += column[:, None] == column
            a, b = forest(shared >= SHARED)
            if len(a):
                yield pa.RecordBatch.from_arrays([bucket.column("set").take(pa.array(x)) for x in (a, b)], ["a", "b"])

    buckets = small[0]
    for more in small[1:]:
        buckets = buckets.union(more)
    buckets = buckets.join(sets, "set").repartition("node").sortWithinPartitions("node")
    return links.union(buckets.mapInArrow(compare, links.schema))


def exact_links(texts: DataFrame) -> DataFrame:
    """All links within candidate groups, counted.

    `texts`: `set`, `text`, `copies`, the candidate group's `root` and its size `n`. Returns
    rows `a`, `b`, `links`: for every set the number of documents it is linked to (`b` NULL),
    and links (`a`, `b`) enough to connect all that are linked.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = texts.withColumn("block", F.pmod(F.xxhash64("set", F.lit(1)), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    rows = rows.select("root", "set", "copies", "text", "block", other)
    rows = rows.withColumn("node", F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")))

    def compare(batches):
        for group in groups(batches, "node"):
            if len(group) < 2:
                continue
            _, data, offsets = next(ts.blocks([group], "text", group.nbytes))
            hashes, of = shingle_sets(data, offsets)
            sizes = np.bincount(of, minlength=len(group))
            _, at, times = np.unique(hashes, return_inverse=True, return_counts=True)
            column = np.cumsum(times > 1) - 1
            common = times[at] > 1
            at, of = column[at[common]], of[common]
            order = np.argsort(at, kind="stable")
            at, of = at[order], of[order]
            shared = np.zeros((len(group), len(group)), np.float32)
            for first in range(0, int(at[-1]) + 1 if len(at) else 0, 2048):
                begin, end = np.searchsorted(at, [first, first + 2048])
                part = np.zeros((len(group), 2048), np.float32)
                part[of[begin:end], at[begin:end] - first] = 1
                shared += part @ part.T
            least, most = LINKED
            linked = (least + most) * shared >= least * (sizes[:, None] + sizes)
            np.fill_diagonal(linked, False)
            block, other = group.column("block").to_numpy(), group.column("other").to_numpy()
            if (block != other).any():
                linked &= block[:, None] != block
            count = linked @ group.column("copies").to_numpy()
            a, b = forest(linked)
            sets = group.column("set")
            ends = pa.concat_arrays([pa.nulls(len(group), sets.type), sets.take(pa.array(b))])
            counts = pa.array(np.concatenate([count, np.zeros(len(a), np.int64)]))
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([sets, sets.take(pa.array(a))]), ends, counts], ["a", "b", "links"])

    schema = rows.select(F.col("set").alias("a"), F.col("set").alias("b"), F.lit(0).cast("bigint").alias("links")).schema
    for field in schema:
        field.nullable = True
    return rows.select("node", "set", "copies", "text", "block", "other").repartition("node").sortWithinPartitions("node").mapInArrow(compare, schema)


def _classes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """`key`, `version`, `root`, `class` and `n_links` of every row of `docs`; `root` tells classes apart, NULL without words."""
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("version"), F.col(f"`{text}`").alias("text"))
    made = {"set": "struct<x:bigint,y:bigint>", "samples": "array<int>"}
    known = stage(scan_texts(rows, ["key", "version"], "text", made, sketch), "jaccard_sketches")
    sets = known.where("set IS NOT NULL").groupBy("set").agg(F.count("*").alias("copies"), F.min(F.struct("key", "version")).alias("first"), F.first("samples").alias("samples"))
    sets = stage(sets, "jaccard_sets")

    nodes = components(candidate_links(sets.select("set", "samples")))
    sizes = nodes.groupBy("root").agg(F.count("*").alias("n"))
    members = nodes.join(sizes, "root").withColumnRenamed("node", "set").join(sets.drop("samples"), "set")
    members = members.withColumns({"first_key": F.col("first.key"), "first_version": F.col("first.version")}).drop("first")
    texts = rows.join(members, rows["key"].eqNullSafe(F.col("first_key")) & (rows["version"] == F.col("first_version")))
    texts = texts.dropDuplicates(["set"]).select("set", "text", "copies", "root", "n")
    found = stage(exact_links(texts), "jaccard_links")

    linked = found.where("b IS NULL").groupBy(F.col("a").alias("set")).agg(F.sum("links").alias("links"))
    roots = components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "set")
    sets = sets.select("set", "copies", "first.key").join(linked, "set", "left").join(roots, "set", "left")
    sets = sets.withColumn("root", F.coalesce("root", "set"))
    classes = sets.groupBy("root").agg(F.min("key").alias("class"))
    sets = sets.join(classes, "root").select("set", "root", "class", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return known.join(sets, "set", "left").select(
        "key", "version", "root", F.coalesce("class", "key").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `version`, `class` and `n_links` of every row of `docs`.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity
    of 0.8 or more; a text of one to four words is one shingle. `n_links` is the number of
    documents linked to this one, equal texts included. `class` is the smallest key among
    all documents connected through links. A NULL text and one without words are linked to
    nothing. `version` is a hash of the text; rows equal in key and text share their result
    and count once each as a link.
    """
    found = _classes(docs, key, text)
    return found.select(F.col("key").alias(key), "version", "class", "n_links")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs`, unchanged, but of each class only one: that of the smallest key, of several such rows any.

    Texts without words are in no class and all stay.
    """
    found = stage(_classes(docs, key, text).where("root IS NOT NULL").select("key", "version", "root"), "jaccard_classes")
    first = found.groupBy("root").agg(F.min(F.struct(F.col("key").isNull().alias("keyless"), "key", "version")).alias("first"))
    first = first.select(F.col("first.key").alias("first_key"), F.col("first.version").alias("first_version"))
    rows = found.groupBy("key", "version").agg(F.count("*").alias("n"))
    rows = rows.join(first, F.col("key").eqNullSafe(F.col("first_key")) & (F.col("version") == F.col("first_version")), "left")
    marks = rows.select(F.col("key").alias(key), "version", F.col("first_version").isNotNull().alias("stays"), "n")
    marks = stage(marks.where("NOT stays OR n > 1"), "jaccard_marks")
    kept, repeated = marked(docs, marks, key, text, "left_anti"), marks.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.union(marked(docs, repeated, key, text, "left_semi").dropDuplicates([key, text]))
