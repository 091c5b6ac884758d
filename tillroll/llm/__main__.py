"""Run one corpus job on a directory of Parquet tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.llm import queries
from tillroll.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``python -m tillroll.llm`` command."""
    jobs = {
        name: job
        for name, job in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="python -m tillroll.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "data",
        help="folder of documents.parquet and the other tables that the job reads",
    )
    parser.add_argument("result", help="new folder to write to")
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    jobs[arguments.job](spark, arguments.data).write.parquet(arguments.result)


if __name__ == "__main__":
    main()
