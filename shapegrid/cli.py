"""Command-line interface: ``python -m shapegrid``, or ``spark-submit shapegrid/__main__.py`` on a cluster."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.sql import SparkSession

from shapegrid.index.answering import RESULT_FORMATS
from shapegrid.index.stages import RunOptions, run_stages
from shapegrid.model import GridSpec
from shapegrid.runtime import log
from shapegrid.sources.jdbc import JdbcShards
from shapegrid.sources.readers import FORMATS

PASSWORD_ENV_VAR = "SHAPEGRID_JDBC_PASSWORD"


def parse_options(argv: Sequence[str] | None = None) -> RunOptions:
    parser = argparse.ArgumentParser(
        prog="shapegrid",
        description="Index time series and search them. A run builds if there is no index or --force-build is given, "
        "optimises if it has neither --force-build nor --threshold, and searches if it has --queries and --threshold.",
    )
    io_group = parser.add_argument_group("input and output")
    io_group.add_argument("--index", required=True, help="folder of the index")
    io_group.add_argument(
        "--series",
        help="collection to index: a path ending in txt, csv or parquet, else object files",
    )
    io_group.add_argument(
        "--queries", help="series to search for, in any of the same formats"
    )
    io_group.add_argument(
        "--collection",
        help="where a search finds its candidates' points (default: in the index)",
    )
    io_group.add_argument("--results", help="folder for the results")
    io_group.add_argument(
        "--input-format",
        choices=FORMATS,
        help="format of all inputs, whatever their paths end in",
    )
    io_group.add_argument("--result-format", choices=RESULT_FORMATS, default="text")
    io_group.add_argument(
        "--first-col",
        type=int,
        default=1,
        help="field of a text line where values start (default 1)",
    )
    io_group.add_argument(
        "--num-partitions",
        type=int,
        help="tasks per stage (default: as the Spark session decides)",
    )

    model_group = parser.add_argument_group("grid construction")
    model_group.add_argument(
        "--force-build",
        action="store_true",
        help="build, or append to the index if there is one",
    )
    model_group.add_argument(
        "--length",
        type=int,
        help="points per series (default: the most frequent number)",
    )
    model_group.add_argument(
        "--sketch-size",
        type=int,
        help=f"projections per series (default {GridSpec.sketch_size})",
    )
    model_group.add_argument(
        "--grid-dim",
        type=int,
        help=f"projections per grid (default {GridSpec.grid_dim})",
    )
    model_group.add_argument(
        "--grid-size",
        type=int,
        help=f"buckets per projection (default {GridSpec.grid_size})",
    )
    model_group.add_argument(
        "--cell-width",
        type=float,
        help="use buckets of this width instead of fitted ones",
    )
    model_group.add_argument(
        "--sample-fraction",
        type=float,
        help=f"share to fit on (default {GridSpec.sample_fraction})",
    )
    model_group.add_argument(
        "--seed", type=int, help=f"seed of matrix and sample (default {GridSpec.seed})"
    )

    search_group = parser.add_argument_group("query processing")
    search_group.add_argument(
        "--threshold",
        type=float,
        default=0.0,
        help="fraction of grids in which a candidate must collide",
    )
    search_group.add_argument(
        "-k", type=int, default=10, help="matches per query (default 10)"
    )
    search_group.add_argument(
        "--stats-only",
        action="store_true",
        help="count candidates instead of saving results",
    )

    jdbc_group = parser.add_argument_group(
        "postings in databases", f"A password is read from ${PASSWORD_ENV_VAR}."
    )
    jdbc_group.add_argument(
        "--jdbc-url", action="append", help="address of one shard; repeat for each"
    )
    jdbc_group.add_argument("--jdbc-table", default="postings")
    jdbc_group.add_argument("--jdbc-driver", help="JDBC class name")
    jdbc_group.add_argument("--jdbc-user")
    jdbc_group.add_argument(
        "--jdbc-batch",
        type=int,
        default=1000,
        help="series per insert batch (default 1000)",
    )

    args = parser.parse_args(argv)
    try:
        return RunOptions(
            index_path=args.index,
            series=args.series,
            queries=args.queries,
            result_path=args.results,
            force_build=args.force_build,
            threshold=args.threshold,
            k=args.k,
            save_results=not args.stats_only,
            result_format=args.result_format,
            parameters=_drop_none_values(
                {field.name: getattr(args, field.name) for field in fields(GridSpec)}
            ),
            input_format=args.input_format,
            first_col=args.first_col,
            shards=_build_jdbc_shards(args) if args.jdbc_url else None,
            num_partitions=args.num_partitions,
            collection=args.collection,
        )
    except ValueError as error:
        parser.error(str(error))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested stages and print the report as one line of JSON."""
    options = parse_options(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName("shapegrid").getOrCreate()
    print(json.dumps(asdict(run_stages(spark, options))))


def _build_jdbc_shards(args: argparse.Namespace) -> JdbcShards:
    properties = {
        "driver": args.jdbc_driver,
        "user": args.jdbc_user,
        "password": os.environ.get(PASSWORD_ENV_VAR),
    }
    return JdbcShards(
        args.jdbc_url, args.jdbc_table, _drop_none_values(properties), args.jdbc_batch
    )


def _drop_none_values(values: dict) -> dict:
    return {name: value for name, value in values.items() if value is not None}
