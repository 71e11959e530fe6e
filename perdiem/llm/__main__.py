"""Run one corpus query on a folder of tables and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from perdiem.llm import queries
from perdiem.reports import get_query_description
from perdiem.session import build_session

_QUERIES = (
    queries.exact_copy_groups,
    queries.near_duplicate_components,
    queries.repeated_passages,
    queries.spot_fingerprints,
    queries.quality_scores,
    queries.predicted_languages,
    queries.toxicity_scores,
    queries.training_mixture,
    queries.piece_ids,
    queries.stored_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="perdiem.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=get_query_description(query).replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data", help="folder with documents.parquet and labels.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
