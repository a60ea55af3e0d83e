"""Entry point for the daily run: send reminders, then rebuild the warehouse."""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame

from plantbook.plans.reminder_run import Counters, ReminderSettings, run_reminders
from plantbook.reminders.outbox import Transport, accept_routable
from plantbook.sources.store import TableStore
from plantbook.sources.tables import create_small_table
from plantbook.warehouse.facts import FACTS
from plantbook.warehouse.publishing import rebuild, register_warehouse

RUN_LOG = "run_log"
_RUN_LOG_COLUMNS = "run_id string, attempt bigint, job string, event string, detail string, elapsed_seconds double"

# Store metadata key for the settings of a daily run that has not completed successfully.
_UNFINISHED_RUN_KEY = "unfinished daily run"

_METRICS = {
    "reminders": [field.name for field in fields(Counters)],
    "warehouse": [fact.name for fact in FACTS],
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """The result of a daily run: a metrics report and the names of the failed jobs.

    `report` has the columns `job`, `metric` and `metric_value`. The value is null if the job did not report it.
    """

    report: DataFrame
    failed_jobs: tuple[str, ...]


def run_daily(
    store: TableStore,
    settings: ReminderSettings,
    transport: Transport = accept_routable,
    dry_run: bool = False,
    outcomes: DataFrame | None = None,
) -> DailyRun:
    """Run the reminder and warehouse jobs against `store`. A failure in one is logged and does not stop the other.

    The run's start, end and job outcomes are appended to the run log as they happen. An undelivered message does
    not count as a failure. A dry run writes nothing, not even the run log. Restarting an interrupted or failed run
    reuses its run time, so reminders sent before the rebuild stopped are not sent again.
    """
    if (note := store.note(_UNFINISHED_RUN_KEY)) and settings.restarts(
        previous_settings := ReminderSettings.from_note(note)
    ):
        settings = previous_settings

    def run_reminders_job() -> dict[str, int]:
        return asdict(
            run_reminders(
                store, settings, transport, dry_run, outcomes=outcomes
            ).counters
        )

    def run_warehouse_job() -> dict[str, int]:
        if dry_run:
            return {}
        rebuild(staging=store, store=store)
        published = register_warehouse(store)
        return {fact.name: published[fact.name].count() for fact in FACTS}

    log_event = _make_run_logger(store, settings, dry_run)
    log_event("run", "started", "")
    results: dict[str, dict[str, int]] = {}
    for name, job in {
        "reminders": run_reminders_job,
        "warehouse": run_warehouse_job,
    }.items():
        try:
            results[name] = job()
        except Exception as error:
            logger.exception("the %s job failed", name)
            log_event(name, "failed", f"{type(error).__name__}: {error}")
        else:
            log_event(name, "succeeded", str(results[name]))
    failed_jobs = tuple(name for name in _METRICS if name not in results)
    log_event("run", "ended", f"{len(failed_jobs)} failed", is_finished=not failed_jobs)

    metrics = [
        (job, name, results.get(job, {}).get(name))
        for job, names in _METRICS.items()
        for name in names
    ]
    rows = [
        {"job": job, "metric": name, "metric_value": value}
        for job, name, value in [*metrics, ("run", "failed_jobs", len(failed_jobs))]
    ]
    return DailyRun(
        create_small_table(
            store.spark, rows, "job string, metric string, metric_value bigint"
        ),
        failed_jobs,
    )


def _make_run_logger(
    store: TableStore, settings: ReminderSettings, dry_run: bool
) -> Callable[..., None]:
    """Return a function that logs run events. The store's version at the start of the run identifies the attempt."""
    run_context = {"run_id": settings.run_id, "attempt": store.version}
    start_time = time.monotonic()

    def log_event(job: str, event: str, detail: str, is_finished: bool = False) -> None:
        logger.info("%s: %s %s %s", settings.run_id, job, event, detail)
        if not dry_run:
            entry = {
                "job": job,
                "event": event,
                "detail": detail,
                "elapsed_seconds": time.monotonic() - start_time,
            }
            with store.publish() as publication:
                publication.append(
                    RUN_LOG,
                    create_small_table(
                        store.spark, [run_context | entry], _RUN_LOG_COLUMNS
                    ),
                )
                publication.note(
                    _UNFINISHED_RUN_KEY, None if is_finished else settings.as_note()
                )

    return log_event
