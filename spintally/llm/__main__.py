"""Run one of the text queries on a folder of tables, and show or save its result."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spintally.llm import queries
from spintally.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.token_counts,
        queries.source_mix,
        queries.quality_scores,
        queries.chat_texts,
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.benchmark_contamination,
        queries.near_duplicate_components,
        queries.repeated_passage_removal,
        queries.exact_copies,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = ArgumentParser(
        description=__doc__, epilog=epilog, formatter_class=RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="folder with <name>.parquet for each table",
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.name](spark or build_session(), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
