"""Which URLs to keep: listed rules first, and a character model for the URLs no rule covers.

The URLs that rules accept and reject teach two character models. Each predicts a character
from up to CONTEXT characters before it: where a long context was seen its counts decide, and
shorter contexts fill in by Witten-Bell smoothing, down to an even spread over all characters.
A URL's score is the mean log-likelihood ratio of its characters under the two models, and the
limit between keeping and blocking is set on ruled URLs that the models have not seen.

All steps are Spark's own functions and joins: characters with their contexts are rows, and
the models are tables, so neither their size nor any URL's length is limited.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from parcelpulse.llm.staging import stage

CONTEXT = 4
#: One in this many ruled URLs sets the limit instead of teaching the models.
HELD_BACK = 5
#: Scores are compared in steps of this width when the limit is set.
STEP = 0.01
_BEFORE_START = "\x02"
_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host, its subdomains, and paths that start with `path`."""

    allow: bool
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty for a NULL URL or one without `://`."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, group), F.lit("")) for group in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _characters(urls: DataFrame) -> DataFrame:
    """One row per character of `text`, with the CONTEXT characters before it."""
    padded = F.concat(F.lit(_BEFORE_START * CONTEXT), "text")
    grams = F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{CONTEXT + 1}}}))."), F.lit(1))
    return urls.withColumn("gram", F.explode(grams)).drop("text")


def character_weights(urls: DataFrame) -> DataFrame:
    """`gram` and `weight`: the log-likelihood ratio of its last character after the others.

    `urls` has `text` and `allow` (true: accepted, false: rejected, NULL: teaches nothing).
    Every run of CONTEXT + 1 characters in `urls` gets a weight, also where only URLs that
    teach nothing hold it.
    """
    seen = lambda allow: F.count_if(F.col("allow") == allow)
    grams = stage(_characters(urls).groupBy("gram").agg(seen(True).alias("good"), seen(False).alias("bad")), "url_grams")
    model = None
    for size in range(CONTEXT + 1):
        end = F.right("gram", F.lit(size + 1)).alias("gram")
        level = grams.groupBy(end).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        if model is None:
            context = W.partitionBy()
            level = level.withColumn("p_good", 1 / F.count("*").over(context)).withColumn("p_bad", F.col("p_good"))
        else:
            context = W.partitionBy(F.left("gram", F.lit(size)))
            level = level.withColumn("shorter", F.right("gram", F.lit(size))).join(model.withColumnRenamed("gram", "shorter"), "shorter")
        for kind in ("good", "bad"):
            total, kinds = F.sum(kind).over(context), F.count_if(F.col(kind) > 0).over(context)
            blend = (F.col(kind) + kinds * F.col(f"p_{kind}")) / (total + kinds)
            level = level.withColumn(f"new_{kind}", F.when(total > 0, blend).otherwise(F.col(f"p_{kind}")))
        model = level.select("gram", F.col("new_good").alias("p_good"), F.col("new_bad").alias("p_bad"))
    return model.select("gram", (F.ln("p_good") - F.ln("p_bad")).alias("weight"))


def best_limit(scored: DataFrame) -> float:
    """The score from which on to accept, so that the error rates on both kinds add up to the least.

    `scored` has `score` and `allow`. Of equally good limits, those between two scores included,
    the one nearest to 0 is taken. Without rows of both kinds, 0.
    """
    bins = scored.groupBy(F.floor(F.col("score") / STEP).alias("bin")).agg(
        F.count_if("allow").alias("good"), F.count_if(~F.col("allow")).alias("bad")
    )
    below = W.orderBy("bin").rowsBetween(W.unboundedPreceding, -1)
    everywhere = W.partitionBy()
    lost = F.coalesce(F.sum("good").over(below), F.lit(0)) / F.sum("good").over(everywhere)
    caught = F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.sum("bad").over(everywhere)
    both = (F.sum("good").over(everywhere) > 0) & (F.sum("bad").over(everywhere) > 0)
    lowest = F.greatest(F.lit(0), F.lag("bin").over(W.orderBy("bin")) + 1)
    rated = bins.select(F.when(both, caught - lost).alias("gain"), F.least("bin", F.coalesce(lowest, F.lit(0))).alias("limit"))
    best = rated.where("gain IS NOT NULL").orderBy(F.desc("gain"), F.abs("limit"), "limit").first()
    return best["limit"] * STEP if best else 0.0


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """`key`, `host`, `path`, `rule`, `verdict` (allow or block) and `score` of every row.

    `rule` names the longest rule that fits, whose verdict holds. Without one `rule` is NULL and
    the character models decide; only such URLs and those that set the limit have a `score`. A
    NULL or empty URL gives the models nothing to reject and is allowed, as is every URL when
    the rules accept none or reject none. Repeated rows are each judged.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.lower(F.col(f"`{url}`")), F.lit("")).alias("text"), host.alias("host"), path.alias("path"))
    by_length = sorted(rules, key=lambda r: (len(r.name), len(r.host)), reverse=True)
    first = lambda value: F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in by_length], F.lit(None))
    rows = rows.select(
        "*", first(lambda r: r.name).cast("string").alias("rule"), first(lambda r: r.allow).cast("boolean").alias("allow"),
        (F.pmod(F.xxhash64("text"), F.lit(HELD_BACK)) == 0).alias("held_back"), F.monotonically_increasing_id().alias("row"),
    )
    rows = stage(rows, "ruled_urls")

    weights = stage(character_weights(rows.select("text", F.when(~F.col("held_back"), F.col("allow")).alias("allow"))), "url_weights")
    judged = rows.where("allow IS NULL OR held_back").select("row", "text")
    scores = stage(_characters(judged).join(weights, "gram").groupBy("row").agg(F.avg("weight").alias("score")), "url_scores")
    scored = rows.join(scores, "row", "left")
    limit = best_limit(scored.where("allow IS NOT NULL AND score IS NOT NULL"))
    taught = rows.where("NOT held_back").agg(F.bool_or("allow"), F.bool_or(~F.col("allow"))).first()
    blocked = F.coalesce(F.col("score") < limit, F.lit(False)) & F.lit(all(taught))
    allowed = F.coalesce("allow", ~blocked)
    return scored.select(F.col("key").alias(key), "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"), "score")
