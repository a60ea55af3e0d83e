"""CLI command handlers. Commands that can partially fail return an exit code."""

import argparse
import csv
import inspect
import json
import sys
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from plantbook.maintenance import baselines, completions, intake, schedule
from plantbook.maintenance.catalog import Catalog
from plantbook.maintenance.records import filter_local_rows
from plantbook.maintenance.write_back import append_to_database
from plantbook.plans.daily import run_daily
from plantbook.plans.maintenance_setup import plan_overview, set_up_maintenance
from plantbook.plans.reminder_run import ReminderSettings, run_reminders
from plantbook.plans.warehouse_refresh import refresh_if_clean, refresh_warehouse
from plantbook.reminders.deliveries import Mail, log_delivered
from plantbook.reminders.outbox import Sender
from plantbook.reminders.recipients import DistributionList
from plantbook.sources.database import Database, extract
from plantbook.sources.delimited import TextFormat, load_export
from plantbook.sources.schemas import EVENTS, NOTIFICATION_LOG, RULES, TASKS
from plantbook.sources.store import TableStore
from plantbook.sources.tables import (
    SourceTables,
    Tables,
    publish_view,
    create_small_table,
)
from plantbook.streaming.completions import stream_completion_windows, stream_due_times
from plantbook.streaming.documents import stream_monthly_sales, match_documents
from plantbook.streaming.feeds import read_feed
from plantbook.streaming.movements import stream_balances, load_movements
from plantbook.streaming.throttle_audit import stream_throttle_verdicts
from plantbook.warehouse import changes
from plantbook.warehouse.catalog import publish_in_catalog
from plantbook.warehouse.publishing import TABLES, register_warehouse, get_report_tables


def due(spark: SparkSession, options: argparse.Namespace) -> None:
    """List overdue and upcoming tasks."""
    _write_or_print_rows(
        schedule.due_list(_tables(spark, options), options.as_of, options.within),
        options,
        "position",
    )


def history(spark: SparkSession, options: argparse.Namespace) -> None:
    """List completions for the given tasks (all by default), newest first."""
    history_df = completions.completion_history(
        _tables(spark, options), options.task_ids or None
    )
    _write_or_print_rows(history_df, options, "task_id", "position")


def mark_done(spark: SparkSession, options: argparse.Namespace) -> int:
    """Record tasks as completed at the run time."""
    details = {"done_by_operator_id": options.operator, "notes": options.notes}
    requests = [
        {"request_id": i, "task_id": task_id, **details}
        for i, task_id in enumerate(options.task_ids, 1)
    ]
    schema = (
        "request_id bigint, task_id bigint, done_by_operator_id bigint, notes string"
    )
    store = _tables(spark, options)
    batch = options.batch or f"completions {store.version + 1}"
    recorded_count = completions.record_completions(
        store, create_small_table(spark, requests, schema), options.as_of, batch
    )
    _write_or_print_rows(
        completions.completion_receipts(store, batch), options, "request_id"
    )
    return int(recorded_count < len(requests))


def send(spark: SparkSession, options: argparse.Namespace) -> None:
    """Queue reminders for due tasks and log those delivered."""
    store = _tables(spark, options)
    outcomes_df = _read_optional_table(spark, options.outcomes)
    run = run_reminders(
        store,
        _build_reminder_settings(options),
        dry_run=options.dry_run,
        outcomes=outcomes_df,
    )
    print(json.dumps(asdict(run.counters)))


def log_outcomes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Log the reminders in the outbox that the mail relay reports as delivered."""
    store = _tables(spark, options)
    print(
        json.dumps(
            log_delivered(
                store, Mail.from_outbox(store, spark.read.parquet(options.outcomes))
            ).counts
        )
    )


def refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild the warehouse from staging."""
    job = refresh_if_clean if options.strict else refresh_warehouse
    store = _tables(spark, options)
    result_df = job(store, store, options.dry_run)
    _write_or_print_rows(result_df, options, result_df.columns[0])
    _update_catalog(store, options)
    return int(
        options.strict
        and not result_df.filter("null_key_rows + repeated_key_rows > 0").isEmpty()
    )


def refresh_documents(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the stored document lines from staging, rewriting only the monthly partitions that changed."""
    store = _tables(spark, options)
    _write_or_print_rows(changes.refresh_documents(store, store), options, "year_month")
    _update_catalog(store, options)


def daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Send the day's reminders, then rebuild the warehouse."""
    store = _tables(spark, options)
    outcomes_df = _read_optional_table(spark, options.outcomes)
    run = run_daily(
        store,
        _build_reminder_settings(options),
        dry_run=options.dry_run,
        outcomes=outcomes_df,
    )
    _write_or_print_rows(run.report, options, "job", "metric")
    _update_catalog(store, options)
    return len(run.failed_jobs)


def set_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a catalog of tasks and rules into a store, with baseline completions."""
    source = SourceTables(spark, options.source)
    store = TableStore(spark, options.target)
    catalog = Catalog(source[TASKS], source[RULES], source["departments"])
    set_up_maintenance(
        store,
        catalog,
        options.as_of,
        _read_optional_table(spark, options.baseline_dates),
    )
    if options.catalog:
        schedule.serve_next_due(store, options.catalog)
    _write_or_print_rows(plan_overview(store), options, "title")


def take_in(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest an export's maintenance tables into the store, preserving local inserts and deletes."""
    store = _tables(spark, options)
    intake.take_in(store, store.base)
    if options.baseline_dates:
        baselines.load_baselines(
            store, spark.read.parquet(options.baseline_dates), options.as_of
        )
    if options.catalog:
        schedule.serve_next_due(store, options.catalog)
    _write_or_print_rows(
        intake.task_summary(store, schedule.due_times(store)), options, "task_id"
    )


def copy_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract the source tables from a database into a new export directory."""
    _write_or_print_rows(
        extract(spark, _load_database_config(options), options.folder),
        options,
        "table_name",
    )


def write_back(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the store's locally added completions and log rows to the source database."""
    store = TableStore(spark, options.target)
    batch = {
        name: filter_local_rows(store[name])
        for name in (EVENTS, NOTIFICATION_LOG)
        if name in store
    }
    print(
        json.dumps(
            append_to_database(_load_database_config(options), batch, store).appended
            if batch
            else {}
        )
    )


def load_text(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append new files from a text export to a staging table in the store, quarantining malformed records."""
    text_format = TextFormat(options.delimiter, options.date_pattern)
    loaded_df = load_export(
        _tables(spark, options), options.folder, options.table, text_format
    )
    print(json.dumps({"loaded_rows": loaded_df.count()}))


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report query. With --target, include the rows that earlier jobs added to the tables."""
    query_params = inspect.signature(options.query).parameters
    query_kwargs = {
        name: getattr(options, name)
        for name in ("as_of", "target")
        if name in query_params
    }
    if options.warehouse:
        source = get_report_tables(TableStore(spark, options.warehouse))
    else:
        source = options.source if "target" in query_params else _tables(spark, options)
    _write_or_print_rows(options.query(spark, source, **query_kwargs), options)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query over the source tables and all tables and views published in the store."""
    tables = _tables(spark, options)
    for name, df in tables.items():
        publish_view(df, name)
    register_warehouse(tables)
    schedule.publish_next_due(tables)
    _write_or_print_rows(spark.sql(options.statement), options)


def follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the files arriving in <feed>/<table>, writing its output table to <target>/<job>."""
    tables = SourceTables(spark, options.source)
    output_dir = f"{options.target}/{options.job}"
    trigger_interval = options.every
    store = TableStore(spark, output_dir)

    def read_stream(table: str) -> DataFrame:
        return read_feed(spark, f"{options.feed}/{table}", table)

    match options.job:
        case "movements":
            query = load_movements(
                read_stream("magmov"), tables, store, trigger_interval
            )
        case "stock-balances":
            query = stream_balances(
                read_stream("magmov"), tables, store, trigger_interval
            )
        case "documents":
            query = match_documents(
                read_stream("docrig"),
                read_stream("doctes"),
                output_dir,
                trigger_interval,
            )
        case "monthly-sales":
            query = stream_monthly_sales(
                read_stream("docrig"), tables, store, trigger_interval
            )
        case "due-times":
            query = stream_due_times(
                read_stream(EVENTS), tables, store, trigger_interval
            )
        case "completion-windows":
            query = stream_completion_windows(
                read_stream(EVENTS), tables[TASKS], store, trigger_interval
            )
        case "throttle":
            query = stream_throttle_verdicts(
                read_stream(NOTIFICATION_LOG), store, trigger_interval
            )
    query.awaitTermination()


def superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the directories that the store's current version no longer references."""
    for folder in TableStore(spark, options.target).superseded_folders():
        print(folder)


def _tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    source = SourceTables(spark, options.source)
    return TableStore(spark, options.target, base=source) if options.target else source


def _read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


def _load_database_config(options: argparse.Namespace) -> Database:
    return Database(**json.loads(options.database.read_text(encoding="utf-8")))


def _update_catalog(store: TableStore, options: argparse.Namespace) -> None:
    if (
        options.catalog
        and not options.dry_run
        and all(table in store for table in TABLES)
    ):
        publish_in_catalog(store, options.catalog)


def _build_reminder_settings(options: argparse.Namespace) -> ReminderSettings:
    distribution = (
        DistributionList(options.to, options.cc, options.bcc)
        if options.mode == "static"
        else None
    )
    sender = Sender(options.sender, options.sender_name, options.reply_to)
    return ReminderSettings(
        options.as_of, options.within, options.throttle, distribution, sender
    )


def _write_or_print_rows(
    df: DataFrame, options: argparse.Namespace, *sort_cols: str
) -> None:
    """Write the rows to --output as Parquet if set; otherwise print them as TSV, followed by the row count."""
    if options.output:
        df.write.parquet(options.output)
        return
    aliases = [f"column_{i}" for i in range(len(df.columns))]
    text_df = (
        (df.orderBy(*sort_cols) if sort_cols else df)
        .toDF(*aliases)
        .selectExpr(*map("string({})".format, aliases))
    )
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    printed_count = 0
    for row in (
        text_df.toLocalIterator()
        if options.preview is None
        else text_df.take(options.preview)
    ):
        writer.writerow(row)
        printed_count += 1
    print(
        f"{printed_count} rows"
        if options.preview is None
        else f"{printed_count} of {df.count()} rows"
    )
