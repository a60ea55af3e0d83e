"""Command-line interface. Run with `python -m plantbook <command>` or through spark-submit."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from plantbook.cli.arguments import parse_args
from plantbook.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 0 on success, otherwise the number of failures."""
    options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("plantbook").setLevel(logging.INFO)
    return options.command(spark or build_session(), options) or 0
