"""Run the jobs from a shell or a scheduler."""

import argparse
import datetime
import inspect
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wattledger import schemas
from wattledger.errors import WattledgerError
from wattledger.ingest.progress import LOAD_MODES
from wattledger.ingest.pulls import LivePull, Pull, RecordedPull
from wattledger.model import build, gates
from wattledger.plans import (
    analytics,
    learning,
    loads,
    model,
    pages,
    raw,
    streams,
    views,
)
from wattledger.refresh import SUCCESS, refresh_feeds
from wattledger.reporting import count_by, logger
from wattledger.session import build_session
from wattledger.sources.dataset import read_model
from wattledger.sources.http import PagedSource
from wattledger.sources.partitioning import Partitioning
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming import boards, monitors
from wattledger.streaming import raw as raw_streams
from wattledger.streaming.landing import run_available_now, read_landing_stream
from wattledger.views.pages import fetch_page
from wattledger.views.requests import SORT_ORDERS, VIEWS, ViewRequest

API_KEY_VARIABLE = "WATTLEDGER_API_KEY"

STREAMS = {
    "upsert": (raw_streams.upsert_landed_rows, schemas.LANDED_ROW_SCHEMA),
    "incremental": (raw_streams.upsert_incremental_pulls, schemas.LANDED_ROW_SCHEMA),
    "pages": (raw_streams.ingest_pages, schemas.ATTEMPT_SCHEMA),
    "facility-totals": (boards.track_facility_totals, schemas.LANDED_ROW_SCHEMA),
    "unit-status": (boards.track_unit_status, schemas.LANDED_ROW_SCHEMA),
    "alerts": (boards.track_outage_alerts, schemas.LANDED_ROW_SCHEMA),
    "hourly-quality": (monitors.track_hourly_quality, schemas.LANDED_ROW_SCHEMA),
    "error-bursts": (monitors.track_error_bursts, schemas.LOG_LINE_SCHEMA),
}

NAMED_QUERIES = {
    name: function
    for module in (loads, pages, raw, model, views, analytics, learning, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the command or any feed failed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        return arguments.command(
            SparkSession.getActiveSession() or build_session(arguments.cores), arguments
        )
    except WattledgerError as error:
        logger.error("%s", error)
        return 1


def _init(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Create a warehouse with custom partitioning instead of the default daily partitions."""
    Warehouse.create(
        spark,
        arguments.warehouse,
        Partitioning(not arguments.by_month, arguments.feed_shards),
    )
    return 0


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load every feed and rebuild its model."""
    feeds = spark.read.schema(schemas.FEED_SCHEMA).parquet(arguments.feeds)
    if arguments.mode:
        feeds = feeds.withColumn("requested_mode", F.lit(arguments.mode))
    warehouse = Warehouse(spark, arguments.warehouse)
    report = refresh_feeds(
        warehouse, feeds, _create_pull(spark, arguments), arguments.extra_field
    )
    return _print_counts(count_by(report, "run_status"), SUCCESS)


def _create_pull(spark: SparkSession, arguments: argparse.Namespace) -> Pull:
    if arguments.recorded:
        return RecordedPull(
            spark.read.schema(schemas.ATTEMPT_SCHEMA).parquet(arguments.recorded),
            arguments.pull,
        )
    if not os.environ.get(API_KEY_VARIABLE):
        raise WattledgerError(
            f"Set {API_KEY_VARIABLE} to call the sources, or replay a pull with --recorded"
        )
    return LivePull(
        PagedSource(os.environ[API_KEY_VARIABLE], arguments.connections), arguments.pull
    )


def _build_model(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Rebuild the model from the current raw table."""
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.quarantine:
        quarantined = build.build_model_with_quarantine(warehouse)
        print(json.dumps({"rows_set_aside": count_by(quarantined, "reason")}))
        return 0
    return _print_counts(
        count_by(build.build_model(warehouse), "verdict"), gates.PASSED
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Print one page of a view as JSON."""
    params = {
        field.name: getattr(arguments, field.name) for field in fields(ViewRequest)
    }
    request = ViewRequest(
        **{name: value for name, value in params.items() if value is not None}
    )
    if arguments.dataset:
        tables = read_model(spark, arguments.dataset)
    else:
        tables = Warehouse(spark, arguments.warehouse).model(arguments.feed)
    print(json.dumps(fetch_page(tables, request), default=str, indent=2))
    return 0


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a streaming job over a landing directory."""
    make_job, schema = STREAMS[arguments.job]
    landing_stream = read_landing_stream(
        spark, arguments.landing, schema, arguments.files_per_batch
    )
    job = make_job(Warehouse(spark, arguments.warehouse), landing_stream)
    if arguments.every:
        job.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_available_now(job)
    return 0


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a named query over a dataset."""
    result = NAMED_QUERIES[arguments.name](spark, arguments.dataset)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)
    return 0


def _print_counts(status_counts: dict[str, int], success_status: str) -> int:
    print(json.dumps({"feeds": status_counts}))
    return 0 if set(status_counts) <= {success_status} else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    init = add_command("init", _init)
    init.add_argument("--warehouse", required=True)
    init.add_argument("--by-month", action="store_true")
    init.add_argument("--feed-shards", type=int, default=Partitioning.feed_shards)

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--feeds", required=True, help="Parquet table of feeds")
    refresh.add_argument(
        "--pull", type=int, required=True, help="the number under which rows are stored"
    )
    refresh.add_argument(
        "--recorded",
        help="Parquet table of attempts to replay instead of calling sources",
    )
    refresh.add_argument(
        "--mode", choices=LOAD_MODES, help="overrides every feed's requested mode"
    )
    refresh.add_argument(
        "--extra-field",
        action="append",
        default=[],
        help="another key of the rows to store",
    )
    refresh.add_argument("--connections", type=int, default=PagedSource.connections)

    build_model = add_command("build-model", _build_model)
    build_model.add_argument("--warehouse", required=True)
    build_model.add_argument(
        "--quarantine", action="store_true", help="set bad rows aside, fail no feed"
    )

    query = add_command("query", _query)
    source = query.add_mutually_exclusive_group(required=True)
    source.add_argument("--warehouse")
    source.add_argument("--dataset")
    query.add_argument("--feed", type=int, help="only this feed of the warehouse")
    query.add_argument("--view", choices=VIEWS)
    query.add_argument("--date", type=datetime.date.fromisoformat)
    query.add_argument("--search")
    query.add_argument("--page", type=int)
    query.add_argument("--page-size", type=int)
    query.add_argument("--sort-by")
    query.add_argument("--sort-order", choices=SORT_ORDERS)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--landing", required=True)
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help="keep running with this trigger, such as '5 minutes'"
    )

    run = add_command("run", _run)
    run.add_argument("name", choices=sorted(NAMED_QUERIES), metavar="NAME")
    run.add_argument("--dataset", required=True)
    run.add_argument("--output", help="write the whole result here as Parquet")
    return parser
