"""Running vectorised scans over a table of texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from parcelpulse.llm import textscan as ts


def scan_texts(docs: DataFrame, keep: list[str], text: str, made: dict[str, str], scan) -> DataFrame:
    """The columns `keep` of every row plus those that `scan(bytes, offsets)` makes of its text.

    `made` names the new columns and their SQL types. The scan returns one value for each
    text, or any number of values and under "row" the texts they belong to.
    """
    rows = docs.select(*[F.col(f"`{c}`").alias(f"keep{i}") for i, c in enumerate(keep)], F.col(f"`{text}`").alias("text"))
    kept = [T.StructField(f"keep{i}", docs.schema[c].dataType) for i, c in enumerate(keep)]
    schema = T.StructType(kept + [T.StructField(c, T._parse_datatype_string(t)) for c, t in made.items()])
    types = [to_arrow_type(f.dataType) for f in schema[len(keep) :]]

    def run(batches):
        for batch, data, offsets in ts.blocks(batches, "text"):
            found = scan(data, offsets)
            columns = [batch.column(i) for i in range(len(keep))]
            if "row" in found:
                columns = [c.take(pa.array(found["row"], pa.int64())) for c in columns]
            columns += [pa.array(found[c], t) for c, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(run, schema).withColumnsRenamed({f"keep{i}": c for i, c in enumerate(keep)})


def marked(docs: DataFrame, marks: DataFrame, key: str, text: str, how: str) -> DataFrame:
    """`docs` joined with `marks` on `key` and the hash of `text` that marks call `version`.

    Columns of `docs` may have any names; those of `marks` are best taken from it.
    """
    same = docs[key].eqNullSafe(marks[key]) & F.xxhash64(docs[text]).eqNullSafe(marks["version"])
    return docs.join(marks, same, how)
