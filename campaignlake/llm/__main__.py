"""Run one corpus query and write its result: ``python -m campaignlake.llm --help``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from campaignlake.llm import queries
from campaignlake.session import build_session

QUERIES = (
    queries.embedding_neighbours,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.toxicity_scores,
    queries.source_mix,
    queries.document_token_counts,
    queries.packed_documents,
    queries.page_main_texts,
    queries.archive_round_trip,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="campaignlake.llm")
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--inputs", required=True, help="folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        spark or build_session(args.master), args.inputs
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
