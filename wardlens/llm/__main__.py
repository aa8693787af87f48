"""Run one training-data operator on a corpus directory, or extract text and metadata from web archives."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardlens.llm import queries
from wardlens.llm.warc import convert_archives
from wardlens.session import build_session

_QUERIES = (
    queries.url_verdicts,
    queries.page_articles,
    queries.document_languages,
    queries.document_quality,
    queries.document_toxicity,
    queries.near_duplicate_documents,
    queries.repeated_bytes,
    queries.benchmark_leaks,
    queries.balanced_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (convert_archives, *_QUERIES):
        subparser = subparsers.add_parser(
            function.__name__, help=inspect.getdoc(function).partition("\n")[0]
        )
        subparser.add_argument("source", help="folder of the input")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(function=function)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    if args.function is convert_archives:
        convert_archives(spark, args.source, args.output)
    else:
        args.function(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
