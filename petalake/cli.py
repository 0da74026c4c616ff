"""Run the five-stage pipeline, a named query, log monitoring or a streaming job, and manage a warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from petalake import schemas
from petalake.layers.delivery_files import read_delivery_folder
from petalake.logs.files import read_log_files
from petalake.models.forest import ForestParams
from petalake.models.store import MODEL_NAME
from petalake.monitoring.webhook import deliver_job_events
from petalake.named_queries import QUERIES, parse_query_arguments
from petalake.plans.five_stages import FAILED, RETRIES, TARGETS, FiveStagePipeline
from petalake.plans.log_monitoring import monitor_logs
from petalake.session import build_session
from petalake.sources.exports import write_folder
from petalake.sources.inputs import read_input, read_inputs
from petalake.sources.scratch import scratch_scope
from petalake.sources.warehouse import Warehouse
from petalake.streaming import jobs
from petalake.streaming.runner import read_stream

# Maps each streaming job name to its function and input schema.
_STREAMS = {
    "layers": (jobs.keep_layers_current, schemas.MEASUREMENTS),
    "log-lines": (jobs.ingest_log_lines, schemas.LOG_LINES),
    "log-counts": (jobs.count_documents, schemas.LOG_DOCUMENTS),
    "model-metrics": (jobs.average_model_metrics, schemas.LOG_DOCUMENTS),
    "vector-alerts": (jobs.raise_vector_alerts, schemas.VECTOR_PAIRS),
    "failure-alerts": (jobs.raise_failure_alerts, schemas.MONITOR_CALLS),
    "run-states": (jobs.track_runs, schemas.MONITOR_CALLS),
    "predictions": (jobs.score_samples, schemas.SCORING_SAMPLES),
}

_FOLDERS = {
    "data": "folder of the input tables",
    "output": "root folder of the warehouse",
    "inbox": "folder in which input files appear",
    "files": "folder of log files, as <application>/<host>/<file>",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    _configure_logging()
    with scratch_scope():
        return options.action(options)


def _list_queries(_: argparse.Namespace) -> int:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:34} {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _run_query(options: argparse.Namespace) -> int:
    """Run a named query, and show or save its result."""
    query = QUERIES[options.name]
    try:
        query_kwargs = parse_query_arguments(query, dict(options.set))
    except ValueError as error:
        print(error, file=sys.stderr)
        return 2
    result_df = query(_create_session(options), options.data, **query_kwargs)
    if options.save:
        write_folder(result_df, options.save, options.format)
    else:
        result_df.show(options.rows, truncate=60)
    return 0


def _run_pipeline(options: argparse.Namespace) -> int:
    """Run bronze, silver, gold, training and inference. Exits with 1 if a stage fails."""
    spark = _create_session(options)
    inputs = read_inputs(spark, options.data, "scoring_samples")
    if options.files:
        inputs["landing_files"] = read_delivery_folder(spark, options.files)
    else:
        inputs["landing_files"] = read_input(spark, options.data, "landing_files")
    warehouse = Warehouse(spark, options.output, inputs)
    params = ForestParams(
        options.trees, options.max_depth, max_fit_rows=options.max_fit_rows
    )
    results = FiveStagePipeline(
        warehouse, options.run_time, options.target, params, options.model_name
    ).run(options.stage)
    for result in results:
        details = {
            "rows": result.row_count,
            "accuracy": result.accuracy,
            "error": result.error,
        }
        formatted_details = (
            f"{name}={value}" for name, value in details.items() if value is not None
        )
        print(f"{result.stage:10} {result.status:8}", *formatted_details)
    return int(any(result.status == FAILED for result in results))


def _process_logs(options: argparse.Namespace) -> int:
    """Build the log table, dashboard tables and alert cards from a folder of log files."""
    spark = _create_session(options)
    activity_df = monitor_logs(
        Warehouse(
            spark, options.output, {"log_lines": read_log_files(spark, options.files)}
        )
    )
    activity_df.orderBy("log_date", "alerts", ascending=False).show(truncate=60)
    return 0


def _stream(options: argparse.Namespace) -> int:
    """Run a streaming job on the files that appear in a folder."""
    spark = _create_session(options)
    job, schema = _STREAMS[options.job]
    stream_df = read_stream(spark, options.inbox, schema, options.format)
    job(
        stream_df, Warehouse(spark, options.output), options.interval
    ).awaitTermination()
    return 0


def _send_notifications(options: argparse.Namespace) -> int:
    """Post undelivered cards for a warehouse's job events to the configured webhook."""
    deliver_job_events(Warehouse(_create_session(options), options.output)).groupBy(
        "outcome"
    ).count().show()
    return 0


def _tables(options: argparse.Namespace) -> int:
    """List a warehouse's tables, or the folders they no longer reference."""
    warehouse = Warehouse(_create_session(options), options.output)
    for name in warehouse.table_names():
        for line in (
            warehouse.table(name).unpublished_folders() if options.unused else [name]
        ):
            print(line)
    return 0


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(settings=dict(options.conf))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="petalake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, action: Callable[[argparse.Namespace], int], *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
        for folder in folders:
            subparser.add_argument(f"--{folder}", required=True, help=_FOLDERS[folder])
        return subparser

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query, "data")
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--set",
        help="a parameter of the query; durations are in seconds",
        **key_value_kwargs,
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    query_parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to this new folder"
    )
    query_parser.add_argument(
        "--format", default="parquet", help="file format for --save"
    )

    run_parser = add_command("run", _run_pipeline, "data", "output")
    run_parser.add_argument("--target", choices=TARGETS, default="dev")
    run_parser.add_argument("--stage", choices=RETRIES, help="run only this stage")
    run_parser.add_argument(
        "--files",
        metavar="FOLDER",
        help="read deliveries from here, not from the landing table",
    )
    run_parser.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now(timezone.utc)
    )
    run_parser.add_argument("--trees", type=int, default=ForestParams.trees)
    run_parser.add_argument("--max-depth", type=int, default=ForestParams.max_depth)
    run_parser.add_argument(
        "--max-fit-rows", type=int, default=ForestParams.max_fit_rows
    )
    run_parser.add_argument("--model-name", default=MODEL_NAME)

    add_command("logs", _process_logs, "files", "output")

    stream_parser = add_command("stream", _stream, "inbox", "output")
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument("--format", default="parquet")
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, the job stops when the inbox is used up",
    )

    add_command("notify", _send_notifications, "output")

    tables_parser = add_command("tables", _tables, "output")
    tables_parser.add_argument(
        "--unused",
        action="store_true",
        help="list the folders of replaced or expired rows",
    )
    return parser


def _configure_logging() -> None:
    """Log in UTC, in the format the log parser expects, so these jobs can be monitored like any other."""
    formatter = logging.Formatter(
        "%(asctime)s [%(threadName)s] %(levelname)-5s %(name)s - %(message)s"
    )
    formatter.converter = time.gmtime
    console_handler = logging.StreamHandler()
    console_handler.setFormatter(formatter)
    logging.basicConfig(handlers=[console_handler])
    logging.getLogger("app").setLevel(logging.INFO)
