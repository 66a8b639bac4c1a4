"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.audits import changes
from orderloom.catalogue import REPORTS, STORED_RESULTS, STREAMS
from orderloom.functions.dates import Month
from orderloom.jobs import (
    archive,
    backfill,
    compaction,
    etl,
    gated_load,
    history,
    ingest,
    jsonl_load,
    quarantine,
    retraction,
    star_schema,
    summary_refresh,
    upsert,
)
from orderloom.models import cancellation
from orderloom.plans import feed, records
from orderloom.session import build_session
from orderloom.sources.jsonl import read_jsonl, write_jsonl
from orderloom.sources.sinks import DEFAULT_DATABASE, CatalogSink, JsonlSink, Sink
from orderloom.sources.store import Store
from orderloom.streaming.feed import start_sender_rejects
from orderloom.streaming.runner import Pace

Arguments = argparse.Namespace

log = logging.getLogger(__name__)


def _create_sink(spark: SparkSession, args: Arguments) -> Sink:
    if args.folder is None:
        return CatalogSink(spark, args.database)
    return JsonlSink(spark, args.folder)


def _read_records(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.ORDER_RECORDS).parquet(args.records)


def _read_snapshot(spark: SparkSession, args: Arguments) -> DataFrame:
    snapshot_df = spark.read.schema(schemas.ORDER_SNAPSHOT).parquet(args.start_from)
    return records.build_snapshot_staging(snapshot_df)


def _output_result(result_df: DataFrame, args: Arguments) -> None:
    if args.output:
        write_jsonl(result_df, args.output)
    else:
        result_df.show(truncate=False)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Turn CSV files into the staging table and the monthly summary, replacing both."""
    sink = _create_sink(spark, args)
    if args.resume and etl.finish_stopped_run(sink):
        log.info("wrote the summary that the stopped load had left out")
    elif args.gate is None:
        etl.run_etl(spark, args.source, sink)
    else:
        gated_load.run_with_quality_gate(spark, args.source, sink, args.gate)
    if args.resume:
        etl.validate_outputs(sink)


def _verify(spark: SparkSession, args: Arguments) -> int:
    """Check that the last load finished and that its two outputs agree."""
    sink = _create_sink(spark, args)
    if not sink.is_finished():
        log.error("the last load did not finish; run it again with --resume")
        return 1
    etl.validate_outputs(sink)
    return 0


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Recover orders from the lines that a load rejected."""
    rejects_df = _create_sink(spark, args).read(etl.REJECTS_OUTPUT, schemas.REJECTS)
    quarantine.replay_quarantine(rejects_df, args.output)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load the CSV files that the store has not seen yet."""
    file_count = ingest.ingest_new_files(Store(spark, args.store), args.inbox)
    log.info("loaded %d new files", file_count)


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Load those of a store's rejected lines that can be repaired."""
    log.info(
        "repaired %d lines", ingest.load_repaired_rejects(Store(spark, args.store))
    )


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Keep CSV files as the table of lines that the feed audits read."""
    archive.archive_feed(spark, args.inbox, args.data_dir)


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Split order records into those that pass cleaning and those that are dropped."""
    quarantine.quarantine_records(_read_records(spark, args), args.output)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge order records into a stored staging table."""
    store = Store(spark, args.store)
    if args.start_from:
        upsert.initialise_staging(store, _read_snapshot(spark, args))
    upsert.merge_orders(
        store, records.get_latest_valid_records(_read_records(spark, args))
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge order records into a stored staging table and keep its summary up to date."""
    store = Store(spark, args.store)
    if args.start_from:
        summary_refresh.initialise_summary(store, _read_snapshot(spark, args))
    with store.transaction() as transaction:
        summary_refresh.merge_batch(transaction, _read_records(spark, args))


def _load_feed(spark: SparkSession, args: Arguments) -> None:
    """Load the archived lines of a data folder into a store from which files can be withdrawn."""
    retraction.load_with_lineage(
        Store(spark, args.store), feed.read_feed_lines(spark, args.data_dir)
    )


def _withdraw(spark: SparkSession, args: Arguments) -> None:
    """Undo loaded files, bringing back the order versions that they had overwritten."""
    retraction.withdraw_files(Store(spark, args.store), args.file_ids)


def _load_star(spark: SparkSession, args: Arguments) -> None:
    """Load the current orders of a log of records into a fact table and its dimensions."""
    orders_df = records.get_latest_valid_records(_read_records(spark, args))
    star_schema.load_orders(Store(spark, args.store), orders_df, args.number)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small files of a month-partitioned table of cleaned records."""
    _output_result(compaction.compact(spark, args.table, args.target_rows), args)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a range of months of a month-partitioned staging table."""
    backfill.backfill_months(
        _read_records(spark, args), args.table, args.first, args.last
    )


def _load_shards(spark: SparkSession, args: Arguments) -> None:
    """Load staging JSON Lines into a month-partitioned table."""
    jsonl_load.load_staging_shards(spark, args.shards, args.table)


def _history(spark: SparkSession, args: Arguments) -> None:
    """Write the table of all versions of each order."""
    history.write_history(_read_records(spark, args), args.table)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run or resume a stream."""
    trigger_config = Pace(args.every, args.max_files)
    STREAMS[args.name](
        spark, args.source, args.store, trigger_config
    ).awaitTermination()


def _watch_senders(spark: SparkSession, args: Arguments) -> None:
    """Run or resume the stream that counts rejected lines per sender."""
    manifest_df = spark.read.schema(schemas.FEED_FILES).parquet(args.delivery_list)
    trigger_config = Pace(args.every, args.max_files)
    start_sender_rejects(
        spark, args.inbox, manifest_df, args.store, trigger_config
    ).awaitTermination()


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run an audit, report or model over the tables of a data folder."""
    report = REPORTS[args.name]
    _output_result(
        report(spark, args.data_dir, **parse_report_kwargs(report, args.set)), args
    )


def _train_risk(spark: SparkSession, args: Arguments) -> None:
    """Learn which orders are likely to be cancelled, and save the model at a new path."""
    cancellation.train(
        cancellation.get_initial_records(_read_records(spark, args)),
        args.model,
        args.until,
    )


def _score_risk(spark: SparkSession, args: Arguments) -> None:
    """Give each order its risk of cancellation by a saved model."""
    scored_df = cancellation.score(
        cancellation.get_initial_records(_read_records(spark, args)), args.model
    )
    _output_result(scored_df.select("order_id", "risk"), args)


def _diff(spark: SparkSession, args: Arguments) -> None:
    """List the orders that differ between two sets of staging JSON Lines."""
    before_df, after_df = (
        read_jsonl(spark, path, schemas.STAGING) for path in (args.before, args.after)
    )
    _output_result(changes.diff_staging(before_df, after_df), args)


def _show(spark: SparkSession, args: Arguments) -> None:
    """Read a result that an incremental job or a stream keeps in a store."""
    _output_result(STORED_RESULTS[args.name](Store(spark, args.store)), args)


def _unused(spark: SparkSession, args: Arguments) -> None:
    """Print the folders that a store no longer reads; delete them while no job is using it."""
    for folder in Store(spark, args.store).unused_folders():
        print(folder)


def year_month(text: str) -> Month:
    """Parse a string such as 2024-03 into a (year, month) tuple."""
    year, month = text.split("-")
    return int(year), int(month)


def parse_report_kwargs(
    report: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments, using the types of the report's defaults."""
    parsers_by_type = {
        int: int,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        tuple: year_month,
    }
    _spark, _data_dir, *optional_params = inspect.signature(report).parameters.values()
    param_parsers = {
        param.name: parsers_by_type[type(param.default)] for param in optional_params
    }
    kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in param_parsers:
            raise ValueError(
                f"{report.__name__} takes {', '.join(param_parsers) or 'nothing'}, not {name}"
            )
        kwargs[name] = param_parsers[name](raw_value)
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each handler's docstring is used as its subcommand's help text."""
    sink_options = argparse.ArgumentParser(add_help=False)
    destination_group = sink_options.add_mutually_exclusive_group(required=True)
    destination_group.add_argument(
        "--folder", help="the outputs are JSON Lines under this folder"
    )
    destination_group.add_argument(
        "--database",
        nargs="?",
        const=DEFAULT_DATABASE,
        help="they are tables (%(const)s)",
    )
    snapshot_options = argparse.ArgumentParser(add_help=False)
    snapshot_options.add_argument(
        "--start-from", metavar="SNAPSHOT", help="first reset the store to this"
    )
    trigger_options = argparse.ArgumentParser(add_help=False)
    trigger_options.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    trigger_options.add_argument(
        "--max-files", type=int, help="the most files in one micro-batch"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="write JSON Lines here instead of showing some rows"
    )

    parser = argparse.ArgumentParser(
        prog="orderloom", description="Load and analyse order feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str, parents=(), choices=None
    ):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.description = handler.__doc__
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    load_parser = add_command("load", _load, "source", parents=[sink_options])
    load_parser.add_argument(
        "--gate", type=Fraction, help="hold files with a greater share of bad lines"
    )
    load_parser.add_argument(
        "--resume", action="store_true", help="reuse a stopped load's staging"
    )
    add_command("verify", _verify, parents=[sink_options])
    add_command("replay", _replay, "output", parents=[sink_options])
    add_command("ingest", _ingest, "inbox", "store")
    add_command("repair", _repair, "store")
    add_command("archive", _archive, "inbox", "data_dir")
    add_command("clean", _clean, "records", "output")
    add_command("merge", _merge, "records", "store", parents=[snapshot_options])
    add_command("refresh", _refresh, "records", "store", parents=[snapshot_options])
    add_command("load-feed", _load_feed, "data_dir", "store")
    add_command("withdraw", _withdraw, "store").add_argument(
        "file_ids", type=int, nargs="+"
    )
    star_parser = add_command("load-star", _load_star, "records", "store")
    star_parser.add_argument(
        "number", type=int, help="the number of this load, which new members keep"
    )
    compact_parser = add_command("compact", _compact, "table", parents=[output_options])
    compact_parser.add_argument(
        "--target-rows", type=int, default=compaction.TARGET_ROWS
    )
    backfill_parser = add_command("backfill", _backfill, "records", "table")
    backfill_parser.add_argument(
        "first", type=year_month, help="the first month, as 2024-01"
    )
    backfill_parser.add_argument("last", type=year_month, help="the last month")
    add_command("load-shards", _load_shards, "shards", "table")
    add_command("history", _history, "records", "table")
    add_command(
        "stream", _stream, "source", "store", parents=[trigger_options], choices=STREAMS
    )
    add_command(
        "watch-senders",
        _watch_senders,
        "inbox",
        "delivery_list",
        "store",
        parents=[trigger_options],
    )
    add_command(
        "show", _show, "store", parents=[output_options], choices=STORED_RESULTS
    )
    add_command("unused", _unused, "store")
    report_parser = add_command(
        "report", _report, "data_dir", parents=[output_options], choices=REPORTS
    )
    report_parser.add_argument(
        "--set",
        nargs="+",
        default=(),
        metavar="NAME=VALUE",
        help="such as first=2025-01-01",
    )
    train_parser = add_command("train-risk", _train_risk, "records", "model")
    train_parser.add_argument(
        "until", type=datetime.fromisoformat, help="learn from before this time"
    )
    add_command("score-risk", _score_risk, "records", "model", parents=[output_options])
    add_command("diff", _diff, "before", "after", parents=[output_options])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. The exit code is 1 for a failed check and 2 for invalid arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except etl.OutputsDisagree as exc:
        log.error("%s", exc)
        return 1
    except (ValueError, FileExistsError, AnalysisException) as exc:
        log.error("%s", exc)
        return 2
