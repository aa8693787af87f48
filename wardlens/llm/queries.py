"""Queries that run each operator with production settings on the ``<name>.parquet`` tables in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from wardlens.llm.decontamination import benchmark_overlaps
from wardlens.llm.language import fit_language_profiles, identify_language
from wardlens.llm.main_text import extract_main_text
from wardlens.llm.mixing import mix_sources
from wardlens.llm.near_duplicates import near_duplicate_classes
from wardlens.llm.quality import evaluate_quality
from wardlens.llm.repeats import MIN_WORDS, cut_repeats
from wardlens.llm.toxicity import fit_toxicity, score_toxicity
from wardlens.llm.url_filter import ALLOW, BLOCK, SiteRule, evaluate_urls

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with 25% of documents ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_language(docs, fit_language_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "distance"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, with 20% of labels ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "terms"
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def balanced_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each page's URL is allowed by the site rules, falling back to blocklist patterns."""
    return evaluate_urls(read_table(spark, folder, "pages"), SITE_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents that contain a benchmark passage, with the matching item and position."""
    return benchmark_overlaps(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining text.

    Fifty words are often shorter than 400 bytes, so ``n_passage_bytes`` counts the bytes in duplicate 50-word
    passages, whether or not they were removed. ``has_repeats`` flags documents with either kind of duplicate.
    """
    passage_bytes = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cut_repeats(
        read_table(spark, folder, "documents"), passage_words=MIN_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remainder")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        (size("spans") + size("passages") > 0).alias("has_repeats"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the canonical document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
