"""Messy export lines made from clean deliveries, whose truth is known, to test cleaning at any size.

Every choice is a hash of the seed, the line and the cell. So a seed gives the same lines
however Spark deals out the rows, and each cell's noise is independent of the others'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import CLEAN_COLUMNS, DATE_FIELDS, LABEL_FIELDS

#: The date spellings of real exports, as Spark date patterns.
SPELLINGS = ("MM/dd/yyyy", "yyyy-MM-dd", "dd-MMM-yyyy")
#: Share of labels written in another way.
ALTERED = 0.15
#: One delivery in so many is scanned twice; one line in so many has no region.
SCANNED_AGAIN, NO_REGION = 50, 100


def random_order(seed: int, what: str, line: Column) -> Column:
    """A 64-bit number that places lines in random order; different lines never tie."""
    return F.xxhash64(F.lit(seed), F.lit(what), line)


def one_in(count: int, rows: DataFrame, order: Column) -> Column:
    """Whether a row is among the first `count`-th part of `rows`, rounded down, in a random order without ties.

    Rows are counted by the leading bits of their order. Only those that share the bits of
    the last row chosen are ranked, so no step sorts the table.
    """
    places = rows.select(order.alias("place")).withColumn("bucket", F.shiftright("place", 48))
    every = Window.partitionBy()
    upto = F.sum("n").over(every.orderBy("bucket"))
    sizes = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("bucket", "n", upto.alias("upto"), F.floor(F.sum("n").over(every) / count).alias("chosen"))
    last = sizes.where("chosen > upto - n AND chosen <= upto").select("bucket", F.expr("chosen - upto + n").alias("nth"))
    ranked = places.join(last, "bucket").withColumn("rank", F.row_number().over(Window.partitionBy("bucket").orderBy("place")))
    return F.coalesce(order <= ranked.where("rank = nth").agg(F.max("place")).scalar(), F.lit(False))


def messy_export(clean: DataFrame, seed: int) -> DataFrame:
    """Export lines of text for `clean`: each delivery as copy 1, and one in SCANNED_AGAIN as copy 2 too.

    Dates come in three spellings. Some labels are in capitals, in small letters or padded, and
    some regions are empty, as is every missing value. `clean` is read several times, so
    pass a stored table. It must hold each delivery id once.
    """
    again = one_in(SCANNED_AGAIN, clean, random_order(seed, "again", F.col("delivery_id")))
    copies = F.when(again, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    lines = clean.select(*CLEAN_COLUMNS, F.explode(copies).alias("copy"))
    # Ids have at most 18 digits, so this number is the line's own.
    line = F.col("delivery_id") * 2 + F.col("copy")

    def drawn(cell: str) -> Column:
        return F.pmod(random_order(seed, cell, line), F.lit(1 << 52)) / float(1 << 52)

    def date(c: str) -> Column:
        text = F.date_format(c, SPELLINGS[-1])
        for i, spelling in reversed(list(enumerate(SPELLINGS[:-1], 1))):
            text = F.when(drawn(c) < i / len(SPELLINGS), F.date_format(c, spelling)).otherwise(text)
        return text

    def label(c: str) -> Column:
        forms = [F.upper(c), F.lower(c), F.concat(F.lit("  "), c, F.lit("  "))]
        text = F.col(c)
        for i, form in reversed(list(enumerate(forms, 1))):
            text = F.when(drawn(c) < ALTERED * i / len(forms), form).otherwise(text)
        return text

    made = {c: date(c) for c in DATE_FIELDS} | {c: label(c) for c in LABEL_FIELDS}
    no_region = one_in(NO_REGION, lines, random_order(seed, "no region", line))
    made["region"] = F.when(~no_region, made["region"])
    return lines.select(*[F.coalesce(made.get(c, F.col(c).cast("string")), F.lit("")).alias(c) for c in CLEAN_COLUMNS], "copy")
