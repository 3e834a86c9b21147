"""`python -m meterline.llm <report> --data <folder> --result <path>` writes one corpus report."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterline.llm.queries import REPORTS
from meterline.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        "meterline.llm",
        description="Reports on a text corpus.",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    descriptions = (
        f"{name}: {inspect.getdoc(job).splitlines()[0]}"
        for name, job in REPORTS.items()
    )
    parser.add_argument(
        "report",
        choices=REPORTS,
        metavar="report",
        help="\n".join(descriptions).replace("%", "%%"),
    )
    parser.add_argument(
        "--data", required=True, help="a folder with one <table>.parquet per table"
    )
    parser.add_argument(
        "--result", required=True, help="a new folder for the report, as Parquet"
    )
    args = parser.parse_args(argv)
    session = spark or build_session(f"meterline-{args.report}")
    REPORTS[args.report](session, args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
