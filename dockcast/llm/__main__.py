"""Run a corpus query: ``python -m dockcast.llm NAME --data FOLDER [--out FOLDER]``."""

import argparse
from collections.abc import Sequence

from dockcast.llm import queries
from dockcast.scratch import scratch_scope
from dockcast.session import build_session

QUERIES = (
    queries.quality_grades,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.declared_licenses,
    queries.shuffled_shards,
    queries.packed_pieces,
    queries.predicted_languages,
    queries.similar_documents,
    queries.similar_embeddings,
    queries.leaked_secrets,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="dockcast.llm", description="Corpus preparation on Spark."
    )
    parser.add_argument("name", choices=list(queries_by_name))
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as <name>.parquet",
    )
    parser.add_argument(
        "--out",
        help="new folder to write the result to as Parquet, instead of showing its first rows",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        result_df = queries_by_name[args.name](spark, args.data)
        if args.out:
            result_df.write.parquet(args.out)
        else:
            result_df.show(truncate=False)


if __name__ == "__main__":
    main()
