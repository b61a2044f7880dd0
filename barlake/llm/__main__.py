"""Run a corpus query on a data directory and write the full result. See `python -m barlake.llm --help`."""

import argparse

from barlake.llm import queries
from barlake.reporting import report
from barlake.session import build_session

QUERIES = (
    queries.page_main_texts,
    queries.document_languages,
    queries.document_quality,
    queries.near_duplicate_documents,
    queries.repeated_passage_removal,
    queries.benchmark_leaks,
    queries.document_secrets,
    queries.similar_documents,
    queries.source_mix,
    queries.document_shards,
)


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m barlake.llm", description="Prepare text for model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.partition("\n")[0],
            description=query.__doc__,
        )
        command.add_argument(
            "data_dir", help="a folder of tables named like documents.parquet"
        )
        command.add_argument("output", help="a new folder for the result, as Parquet")
        command.set_defaults(query=query)
    args = parser.parse_args()
    report(args.query.__name__, args.query(build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
