"""Command-line interface. See ``python -m tocsin <command> --help`` for usage."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tocsin.functions import clock
from tocsin.plans import (
    alarm_grid,
    alerts,
    chat,
    densities,
    forecast,
    operations,
    panel,
    regional,
    reports,
    risk,
    splits,
    topic_windows,
    topics,
    training,
    weather,
)
from tocsin.streaming import chat as chat_streams
from tocsin.streaming import feeds

JOBS = {
    job.__name__: job
    for module in (
        alerts,
        alarm_grid,
        weather,
        chat,
        reports,
        topics,
        topic_windows,
        panel,
        densities,
        splits,
        training,
        regional,
        forecast,
        risk,
        operations,
        feeds,
        chat_streams,
    )
    for job in module.JOBS
}


def local_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming the local time zone if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed if parsed.tzinfo else parsed.replace(tzinfo=ZoneInfo(clock.LOCAL_ZONE))
    )


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    input_opt, store_opt, start_opt, now_opt, output_opt = [
        ArgumentParser(add_help=False) for _ in range(5)
    ]
    input_opt.add_argument("--input", required=True, help="folder of the raw tables")
    store_opt.add_argument(
        "--store",
        required=True,
        help="folder in which stores and models are kept between runs",
    )
    start_opt.add_argument(
        "--start", type=local_time, required=True, help="the first hour wanted"
    )
    now_opt.add_argument(
        "--now",
        type=local_time,
        default=datetime.now(UTC),
        help="a time to use instead of the clock",
    )
    output_opt.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are printed",
    )

    parser = ArgumentParser(
        prog="tocsin",
        description="Hourly air-alert analytics and forecasting on Spark.",
    )
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    add_command("list", help="list the jobs that 'run' knows")
    run = add_command(
        "run", parents=[input_opt, output_opt], help="run one job over the raw tables"
    )
    run.add_argument("job")
    run.add_argument(
        "--store",
        help="folder for what the job writes and resumes from (default: a temporary one)",
    )
    run.add_argument(
        "--every",
        help="keep a streaming job running and look for files this often, such as '1 minute'",
    )

    add_command(
        "setup",
        parents=[input_opt, store_opt, output_opt],
        help="fill the stores and fit vocabulary, codes and topics",
    )
    add_command(
        "refresh",
        parents=[input_opt, store_opt, output_opt],
        help="bring the four stores up to date and describe them",
    )
    read = add_command(
        "read",
        parents=[store_opt, output_opt],
        help="give a store's rows of a time range",
    )
    read.add_argument("name", choices=operations.STORES)
    read.add_argument(
        "--start", type=local_time, help="the first hour wanted (default: the earliest)"
    )
    read.add_argument(
        "--end", type=local_time, help="the last hour wanted (default: the latest)"
    )
    live = add_command(
        "live",
        parents=[store_opt, output_opt],
        help="give what a streaming job has stored, without starting it",
    )
    live.add_argument("name", choices=feeds.READERS)
    add_command(
        "panel",
        parents=[input_opt, store_opt, start_opt, now_opt, output_opt],
        help="build recent panel rows from the stores",
    )
    retrain = add_command(
        "retrain",
        parents=[input_opt, store_opt, now_opt, output_opt],
        help="weekly: fit a model, keep it if it is better",
    )
    retrain.add_argument(
        "--trees",
        type=int,
        default=operations.PRODUCTION_TREES,
        help="number of boosted trees",
    )
    add_command(
        "score",
        parents=[input_opt, store_opt, start_opt, now_opt, output_opt],
        help="score recent panel rows with the stored model",
    )
    add_command(
        "forecast",
        parents=[input_opt, store_opt, now_opt, output_opt],
        help="hourly: refresh, forecast 24 hours and publish",
    )
    add_command(
        "current",
        parents=[input_opt, store_opt, now_opt, output_opt],
        help="give the risk bands that a reader gets in this hour",
    )

    export = add_command(
        "export-chat",
        parents=[input_opt, output_opt],
        help="export channel messages to CSV in time order",
    )
    export.add_argument("--to", required=True, help="folder for the CSV files")
    export.add_argument(
        "--since",
        type=local_time,
        default=chat.EXPORT_START,
        help="earliest posting time",
    )
    export.add_argument(
        "--channel", action="append", help="may be repeated (default: all channels)"
    )
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Dispatch the parsed command and return its result."""
    if args.command == "run":
        if args.job not in JOBS:
            raise ValueError(
                f"There is no job {args.job!r}; the command 'list' shows them all."
            )
        kwargs = {"store_dir": args.store, "output_dir": args.store}
        if args.every:
            kwargs["trigger"] = {"processingTime": args.every}
        params = inspect.signature(JOBS[args.job]).parameters
        return JOBS[args.job](
            spark,
            args.input,
            **{name: value for name, value in kwargs.items() if name in params},
        )
    if args.command == "export-chat":
        return chat.chat_export(spark, args.input, args.to, args.since, args.channel)
    if args.command == "setup":
        operations.set_up(spark, args.input, args.store)
        return operations.describe_stores(spark, args.store)
    if args.command == "refresh":
        operations.refresh_stores(spark, args.input, args.store)
        return operations.describe_stores(spark, args.store)
    if args.command == "live":
        return feeds.READERS[args.name](spark, args.store)
    if args.command == "read":
        bounds = [
            dt and clock.datetime_to_epoch_hour(dt) for dt in (args.start, args.end)
        ]
        return operations.read_store(spark, args.store, args.name, *bounds)

    now = clock.datetime_to_epoch_hour(args.now)
    if args.command == "forecast":
        forecast_df = operations.forecast_hour(spark, args.input, args.store, now)
        if forecast_df.isEmpty():
            raise ValueError(
                "Nothing was published: no region has complete data and a day of weather."
            )
        return forecast_df
    if args.command == "current":
        regions = spark.read.parquet(f"{args.input}/regions.parquet")
        return forecast.read_current_forecast(
            regions, f"{args.store}/forecasts", clock.wall_datetime(now)
        )

    start = (
        now - splits.HISTORY_HOURS
        if args.command == "retrain"
        else clock.datetime_to_epoch_hour(args.start)
    )
    sources = operations.stored_sources(spark, args.input, args.store, start, now)
    panel_df = panel.panel_rows(sources, start)
    if args.command == "retrain":
        return operations.retrain(
            panel_df.checkpoint(), now, f"{args.store}/alarm_model", args.trees
        )
    if args.command == "score":
        return operations.score_with_stored_model(
            panel_df, sources.regions, f"{args.store}/alarm_model"
        )
    return panel_df


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tocsin").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"tocsin {args.command}")
        .config("spark.ui.enabled", False)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        # A panel build generates a few hundred classes; with the default cache size of 100, loops would recompile them.
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        # Recording the call site of every column expression is slow for panels with a hundred columns.
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .getOrCreate()
    )
    try:
        result = run_command(spark, args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"tocsin: {error}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    return 0
