"""The corpus operators applied to a folder of tables, each as a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelpulse.llm import collocations, decontamination, html_text, jaccard_join, line_dedup, mixing, personal_data
from parcelpulse.llm import quality_classifier, quality_rules, substring_dedup, url_filter, web_archive, whitening
from parcelpulse.plans.workspace import run_dir
from parcelpulse.sources import read_table

#: English pages of one domain are kept from its main host only; two language sections of another go.
URL_RULES = [
    url_filter.Rule(True, "com"),
    url_filter.Rule(False, "example.com", "/en/"),
    url_filter.Rule(True, "www.example.com", "/en/"),
    url_filter.Rule(False, "net", "/es/"),
    url_filter.Rule(False, "net", "/fr/"),
]


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's rule counts and whether weighted rule votes keep it."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.judge_quality(docs, ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's learned quality score; a fifth of the ids is held out from learning."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scored = quality_classifier.score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), fold.isin(2, 3, 4), fold == 1
    )
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of eight shards draw each document when sources are mixed to weights 5, 2, 1, repeating."""
    drawn = mixing.draw_mixture(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), key="doc_id", shards=8)
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, in one piece or reordered, with the item."""
    found = decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.col("item").alias("item_id"), "covered", "n_tiles", "n_items")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, without the line passages that an earlier one holds too."""
    return line_dedup.drop_repeated_chunks(read_table(spark, data_dir, "documents"), "doc_id")


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates and the number of documents similar to it."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents")).select("doc_id", F.col("class").alias("class_id"), "n_links")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data or words that reveal it."""
    return personal_data.personal_data(read_table(spark, data_dir, "documents")).drop("version")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages").select("page_id", "html"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when all 200-byte strings that occur twice go, and a digest of the rest."""
    cut = substring_dedup.drop_repeated_strings(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back, in the order of the archives' common index."""
    path = run_dir(spark, "corpus/archives")
    web_archive.write_archives(read_table(spark, data_dir, "pages"), path, F.lit("2024-01-01T00:00:00Z"))
    found = web_archive.capture_index(spark, path)
    key = lambda column: web_archive.record_key(column).cast("bigint")
    return found.select(
        key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", key("refers_to").alias("refers_to"), "url_key", "captured_at"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words attract each other most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by URL_RULES or by the models they teach."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each."""
    white = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    components = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return white.select("vec_id", components, "n", "deviation", "identity_error").select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
