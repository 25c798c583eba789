"""Run one of the corpus queries: ``python -m quarterbook.llm NAME DATA_DIR [--save PATH]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quarterbook.llm import queries
from quarterbook.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Print the first rows of a query's result, or write all of them."""
    parser = argparse.ArgumentParser(
        prog="quarterbook.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument("name", choices=sorted(QUERIES))
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and pages.parquet",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet directory"
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.name](spark or build_session(), args.data_dir)
    if args.save:
        result_df.write.parquet(args.save, compression="zstd")
    else:
        result_df.show()


if __name__ == "__main__":
    main()
