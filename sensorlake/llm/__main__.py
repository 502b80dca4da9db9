"""Apply one corpus operator to a folder of Parquet tables, and write its result.

python -m sensorlake.llm near_duplicate_classes CORPUS OUTPUT
"""

import argparse
from collections.abc import Sequence

from sensorlake.llm import queries
from sensorlake.session import session_builder

OPERATORS = (
    queries.quality_scores,
    queries.near_duplicate_classes,
    queries.deduplicated_passages,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.document_shards,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.archived_pages,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. If the output folder already exists, fail without modifying it."""
    parser = argparse.ArgumentParser(
        "sensorlake.llm", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="operator")
    for operator in OPERATORS:
        subparser = subparsers.add_parser(operator.__name__, help=operator.__doc__)
        subparser.add_argument("corpus", help="the folder with the input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(operator=operator)
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    args.operator(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
