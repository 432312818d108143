"""Apply a corpus operator to a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from guildhall.llm import queries
from guildhall.session import start_session

COMMANDS = (
    queries.url_verdicts,
    queries.archive_index,
    queries.page_texts,
    queries.quality_ledger,
    queries.quality_ablations,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.deduplicated_texts,
    queries.document_fingerprints,
    queries.token_round_trip,
    queries.packing_plan,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="guildhall.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "data_dir",
            help="the folder of documents.parquet, pages.parquet and labels.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(start_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
