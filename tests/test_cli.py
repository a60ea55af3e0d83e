"""End-to-end tests for the CLI commands. All email addresses are fictitious."""

import json
from pathlib import Path

import pytest

from plantbook.cli import main
from plantbook.cli.arguments import parse_args
from plantbook.plans.daily import RUN_LOG
from plantbook.reminders.outbox import OUTBOX
from plantbook.sources.schemas import EVENTS, NOTIFICATION_LOG, RULES, TASKS
from plantbook.sources.store import TableStore
from plantbook.streaming.completions import DUE_TIMES
from tests.support import (
    NOW,
    make_completion,
    get_file_mtimes,
    make_table,
    make_rule,
    values,
    write_folder,
)


@pytest.fixture
def source(tmp_path):
    tables = {
        TASKS: [
            {
                "title": "Ingrassare",
                "responsible_operator_id": 1,
                "created_at": "2025-11-28 08:00",
            }
        ],
        RULES: [make_rule(1, "WEEKLY", 1)],
        "operators": [{"email": "ada@example.com", "first_name": "Ada"}],
        "anagrafe": [{"codice": None}],
        "magmov": [{"datamov": "2025-01-01"}],
    }
    return write_folder(tmp_path / "source", tables)


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


@pytest.fixture
def run(spark, source, target, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout."""

    def run_command(*args):
        exit_code = main(
            [
                *args,
                "--source",
                source,
                "--target",
                str(target),
                "--as-of",
                "2025-12-01 08:00",
            ],
            spark,
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_task_is_due_within_horizon_until_marked_done(run):
    assert "Ingrassare" not in run("due", "--within", "4")[1]
    assert "Ingrassare" in run("due", "--within", "5")[1]
    assert run("mark-done", "1", "--operator", "1", "--notes", "fatto")[0] == 0
    assert "Ingrassare" not in run("due")[1]
    assert "Ada" in run("history", "1")[1]


def test_rejected_completion_and_failed_strict_refresh_exit_nonzero(run):
    exit_code, stdout = run("mark-done", "99")
    assert exit_code == 1 and "unknown_task" in stdout
    assert run("refresh", "--strict")[0] == 1


@pytest.mark.parametrize(
    "mistake",
    [("--zone", "Mars/Base"), ("--as-of", "yesterday"), ("--to", "a@example.com")],
)
def test_invalid_arguments_exit_with_usage_error(mistake):
    with pytest.raises(SystemExit, match="2"):
        parse_args(["send", "--source", "in", "--target", "out", *mistake])


def test_as_of_with_utc_offset_is_converted_to_plant_local_time():
    assert (
        parse_args(["due", "--source", "in", "--as-of", "2025-12-01T07:00Z"]).as_of
        == NOW
    )


def test_dry_runs_write_no_files(run, target):
    exit_code, stdout = run(
        "send", "--mode", "static", "--to", "a@example.com", "--dry-run"
    )
    assert (exit_code, json.loads(stdout)) == (
        0,
        {"rows_found": 1, "distinct_recipients": 1, "sent": 0, "skipped": 1},
    )
    assert run("daily", "--dry-run")[0] == run("refresh", "--dry-run")[0] == 0
    assert not get_file_mtimes(target)


def test_daily_rebuilds_warehouse_when_reminders_fail_and_rerun_sends_no_duplicates(
    spark, run, source, target
):
    rules_path = Path(source) / f"{RULES}.parquet"
    original_bytes = rules_path.read_bytes()
    # Simulate a corrupt source file.
    rules_path.write_text("not Parquet")
    assert run("daily", "--catalog", "nightly")[0] == 1
    assert spark.table("nightly.fact_magmov").count() == 1
    assert spark.table("nightly.vw_fact_docrig_detail").isEmpty()

    rules_path.write_bytes(original_bytes)
    assert run("daily")[0] == run("send")[0] == 0
    store = TableStore(spark, target)
    assert store[OUTBOX].count() == store[NOTIFICATION_LOG].count() == 1
    assert [
        entry[2]
        for entry in values(
            store[RUN_LOG], "attempt", "elapsed_seconds", "job || ' ' || event"
        )
    ] == [
        *("run started", "reminders failed", "warehouse succeeded", "run ended"),
        *("run started", "reminders succeeded", "warehouse succeeded", "run ended"),
    ]


def test_report_runs_on_refreshed_warehouse_without_source(spark, run, target, capsys):
    assert run("refresh")[0] == 0
    assert (
        main(["report", "stock_flow_by_month", "--warehouse", str(target)], spark) == 0
    )
    assert "2025-01" in capsys.readouterr().out


def test_output_option_writes_parquet_instead_of_printing(spark, run, tmp_path):
    assert run("set-up", "--output", str(tmp_path / "plan")) == (0, "")
    assert values(
        spark.read.parquet(str(tmp_path / "plan")), "title", "event_count"
    ) == [("Ingrassare", 1)]


def test_report_and_sql_commands_use_as_of_time_and_stored_tables(run):
    assert "2025-12-05 08:00:00" in run("report", "schedule_projection")[1]
    assert "AUTO_SEED baseline 2026-01-01" in run("report", "load_baselines")[1]
    assert "2026-01-08 08:00:00" in run("report", "next_due")[1]
    assert (
        "2026-01-08 08:00:00"
        in run("sql", "SELECT next_due_at FROM vw_maintenance_next_due")[1]
    )


def test_stream_processes_available_feed_data(spark, run, tmp_path, target):
    make_table(spark, EVENTS, [make_completion(1, "2025-11-30 10:00")]).write.parquet(
        str(tmp_path / "feed" / EVENTS)
    )
    assert run("follow", "due-times", "--feed", str(tmp_path / "feed"))[0] == 0
    due_times_df = DUE_TIMES.read(TableStore(spark, target / "due-times"))
    assert values(due_times_df, "string(next_due_at)") == ["2025-12-07 10:00:00"]


def test_loads_delimited_text_and_lists_superseded_loads(
    spark, run, tmp_path, target, capsys
):
    (tmp_path / "groups.csv").write_text("codice|descrizion|livello\nG1|Viti|1\n")
    _, stdout = run(
        "load-text", "maggrp", str(tmp_path / "groups.csv"), "--delimiter", "|"
    )
    assert json.loads(stdout) == {"loaded_rows": 1}

    store = TableStore(spark, target)
    first_load_folders = store.load_folders("maggrp")
    with store.publish() as publication:
        publication.replace("maggrp", store["maggrp"])
        assert TableStore(spark, target).superseded_folders() == []
    main(["superseded", "--target", str(target)], spark)
    assert capsys.readouterr().out.split() == first_load_folders


def test_prints_all_rows_unless_preview_is_set(spark, tmp_path, capsys):
    source = write_folder(
        tmp_path / "long", {EVENTS: [make_completion(1, "2025-01-01")] * 70}
    )
    main(["history", "--source", source], spark)
    lines = capsys.readouterr().out.splitlines()
    assert (len(lines), lines[-1]) == (72, "70 rows") and lines[1].startswith(
        "70\t1\t2025-01-01 00:00:00"
    )
    main(["history", "--source", source, "--preview", "3"], spark)
    assert capsys.readouterr().out.splitlines()[4:] == ["3 of 70 rows"]


def test_notifications_are_logged_only_after_relay_confirms_delivery(
    spark, run, tmp_path, target
):
    def write_outcomes(messages, name):
        outcomes = messages.selectExpr(
            "message_id",
            "TIMESTAMP_NTZ '2025-12-02' AS reported_at",
            "true AS delivered",
        )
        outcomes.write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    empty_outcomes_path = write_outcomes(spark.range(0).toDF("message_id"), "none")
    assert json.loads(run("send", "--outcomes", empty_outcomes_path)[1])["sent"] == 0
    assert TableStore(spark, target)[NOTIFICATION_LOG].isEmpty()
    _, stdout = run(
        "log-outcomes", write_outcomes(TableStore(spark, target)[OUTBOX], "all")
    )
    assert json.loads(stdout) == {"delivered": 1, "failed": 0, "pending": 0}
    assert TableStore(spark, target)[NOTIFICATION_LOG].count() == 1


def test_ingests_export_with_baseline_dates_and_registers_view(spark, run, tmp_path):
    spark.sql("SELECT 1L AS task_id, DATE '2025-11-29' AS fixed_date").write.parquet(
        str(tmp_path / "dates")
    )
    assert (
        "2025-12-06 08:00:00"
        in run(
            "take-in", "--baseline-dates", str(tmp_path / "dates"), "--catalog", "shop"
        )[1]
    )
    run("mark-done", "1")
    assert values(
        spark.table("shop.vw_maintenance_next_due"), "string(next_due_at)"
    ) == ["2025-12-08 08:00:00"]
