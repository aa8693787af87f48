"""From raw documents to a shuffled training mix.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and ``benchmark.parquet``
(item_id, text). Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back by the next, so
losing an executor requires recomputing at most part of one stage.

Every stage processes full texts of any length, passes extra columns through regardless of their names, and returns an
empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from wardlens.llm.decontamination import drop_contaminated
from wardlens.llm.mixing import mix_sources
from wardlens.llm.near_duplicates import drop_near_duplicates
from wardlens.llm.quality import drop_low_quality
from wardlens.llm.queries import read_table
from wardlens.llm.repeats import drop_repeated_passages
from wardlens.session import build_session
from wardlens.sources.scratch import settled

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and incompressible texts. Duplicate rows are all kept or all dropped."""
    return drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the lowest ``doc_id``. Rows with no words or a null ID are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of any repeated 400-byte or 50-word span, drop rows left blank and recompute ``n_chars``.

    Null, empty and short texts are unchanged. Duplicate rows count as repeats of each other.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", char_length("text").cast("long")
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Null counts as its own source.

    Adds the columns ``copy`` and ``shuffle_key``, replacing any existing columns with those names.
    """
    return mix_sources(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in a corpus folder."""
    return _materialize_stages(STAGES, spark, sf_dir)


@settled
def _materialize_stages(
    stages: list[tuple[str, Stage]], spark: SparkSession, folder: str
) -> DataFrame:
    """Return the last stage's materialized output. Each intermediate output is deleted once the next is written."""
    *upstream_stages, (_, stage) = stages
    docs = (
        _materialize_stages(upstream_stages, spark, folder)
        if upstream_stages
        else read_table(spark, folder, "documents")
    )
    return stage(spark, docs, folder)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
