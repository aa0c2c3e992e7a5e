"""Command-line interface. Exits with 0 on success, 2 for invalid arguments and 1 for any other error."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmart.cli.arguments import build_parser
from tripmart.session import limit_listing_parallelism
from tripmart.sources import storage
from tripmart.sources.scratch import scratch_scope

logger = logging.getLogger("tripmart")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Arguments are validated before Spark starts."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        with _spark_session(args) as spark, scratch_scope(
            spark
        ), limit_listing_parallelism(spark):
            _output_result(args.run(spark, args), args)
    except Exception:
        logger.exception("%s failed", args.command)
        return 1
    return 0


@contextmanager
def _spark_session(args: argparse.Namespace) -> Iterator[SparkSession]:
    """Yield the active session, or create one using the cluster's master and catalog configuration."""
    active_session = SparkSession.getActiveSession()
    if active_session:
        yield active_session
        return
    spark_conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": args.spark_ui,
    }
    with SparkSession.builder.appName(f"tripmart {args.command}").config(
        map=spark_conf
    ).getOrCreate() as spark:
        if (
            getattr(args, "table", None)
            and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        ):
            logger.warning(
                "The session has no metastore, so the table will be gone when this command ends"
            )
        yield spark


def _output_result(result: DataFrame | dict | None, args: argparse.Namespace) -> None:
    if isinstance(result, DataFrame) and args.output:
        storage.write_parquet(result, args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    elif result is not None:
        print(json.dumps(result, default=str))
