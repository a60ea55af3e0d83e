"""Tests for due time calculation and the jobs that modify the maintenance tables."""

from datetime import date, datetime
from functools import partial

import pytest

from plantbook.maintenance import baselines, intake, projection, purge, schedule
from plantbook.maintenance.catalog import Catalog, load_catalog
from plantbook.maintenance.records import conform_to_table, with_new_ids
from plantbook.plans.maintenance_setup import set_up_maintenance
from plantbook.sources.schemas import EVENTS, NOTIFICATION_LOG, RULES, TASKS
from plantbook.sources.store import Publication, TableStore
from plantbook.sources.tables import create_small_table
from tests.support import NOW, make_completion, make_tables, make_rule, values


def due_times(tables):
    return dict(values(schedule.due_times(tables), "task_id", "string(next_due_at)"))


def test_intervals_preserve_time_of_day_and_clamp_to_month_end(spark):
    cases = {
        ("2024-01-31 08:00", "MONTHLY", 1): "2024-02-29 08:00:00",
        ("2024-02-29 08:00", "MONTHLY", 1): "2024-03-29 08:00:00",
        ("2024-02-29 08:00", "YEARLY", 1): "2025-02-28 08:00:00",
        ("2024-03-24 02:30", "WEEKLY", 1): "2024-03-31 02:30:00",
        ("2026-01-01 08:00", "INTERVAL_DAYS", 45): "2026-02-15 08:00:00",
        ("2026-01-01 08:00", "INTERVAL_DAYS", 0): "2026-01-01 08:00:00",
        ("2026-01-01 08:00", "MONTHLY", -1): "2025-12-01 08:00:00",
        ("2026-01-01 08:00", "YEARLY", 7973): "9999-01-01 08:00:00",
        ("2026-01-01 08:00", "YEARLY", 7974): None,
        ("2026-01-01 08:00", "WEEKLY", -(2**31)): None,
        ("2026-01-01 08:00", "WEEKLY", None): None,
    }
    rules = [
        make_rule(task_id, kind, interval)
        for task_id, (_, kind, interval) in enumerate(cases, start=1)
    ]
    events = [
        make_completion(task_id, anchor)
        for task_id, (anchor, _, _) in enumerate(cases, start=1)
    ]
    tables = make_tables(
        spark, **{TASKS: [{}] * len(cases), RULES: rules, EVENTS: events}
    )
    assert due_times(tables) == dict(enumerate(cases.values(), start=1))


def test_due_time_uses_earliest_valid_active_rule_of_active_task(spark):
    rules = [
        *(
            make_rule(1, "INTERVAL_DAYS", 45),
            make_rule(1, "MONTHLY", 1),
            make_rule(1, "WEEKLY", 1, active=2),
        ),
        *(
            make_rule(2, "YEARLY", -3000),
            make_rule(2, "YEARLY", -2),
            make_rule(2, "MONTHLY", 1),
        ),
        *(make_rule(3, "WEEKLY", 1, active=0), make_rule(4, "WEEKLY", 1)),
    ]
    tables = make_tables(spark, **{TASKS: [{}, {}, {}, {"active": 2}], RULES: rules})
    assert due_times(tables) == {1: "2025-02-01 08:00:00", 2: "2023-01-01 08:00:00"}


def test_projection_keeps_clamped_day_and_selects_earliest_rule_per_occurrence(spark):
    rules = [
        make_rule(1, "MONTHLY", 1),
        make_rule(2, "MONTHLY", 1),
        make_rule(2, "INTERVAL_DAYS", 30),
        make_rule(3, "WEEKLY", 0),
    ]
    tables = make_tables(
        spark,
        **{TASKS: [{}] * 3, RULES: rules, EVENTS: [make_completion(1, "2025-12-31")]},
    )
    occurrences_df = projection.occurrences(tables, NOW, before=date(2026, 4, 1))
    monthly_dates = ["2026-01-31", "2026-02-28", "2026-03-28"]
    mixed_rule_dates = [
        "2025-12-01",
        "2025-12-31",
        "2026-01-30",
        "2026-02-28",
        "2026-03-28",
    ]
    assert values(
        occurrences_df, "task_id", "occurrence", "string(date(planned_at))"
    ) == [
        (task_id, *occurrence)
        for task_id, dates in ((1, monthly_dates), (2, mixed_rule_dates))
        for occurrence in enumerate(dates, start=1)
    ]


@pytest.fixture
def catalog(spark):
    tasks = [
        {"title": "Pulire"},
        {"title": "Tarare", "area_label": "stampa"},
        {"title": "TARARÉ ", "active": 0},
    ]
    rules = [
        make_rule(1, "WEEKLY", 1),
        make_rule(1, "WEEKLY", 2),
        make_rule(2, "YEARLY", 1),
    ]
    rules += [make_rule(3, "YEARLY", 1), make_rule(3, "MONTHLY", None)]
    departments = [
        {"department_id": department_id, "department_name": "Stampa"}
        for department_id in (7, 4)
    ]
    tables = make_tables(spark, **{TASKS: tasks, RULES: rules}, departments=departments)
    return Catalog(tables[TASKS], tables[RULES], tables["departments"])


def test_load_catalog_inserts_only_missing_rows_without_reusing_orphaned_ids(
    spark, tmp_path, catalog
):
    stored_rules = [make_rule(1, "WEEKLY", 1), make_rule(1, "WEEKLY", 2, active=0)]
    tables = {
        TASKS: [{"title": "pulire ", "active": 0}],
        RULES: stored_rules,
        EVENTS: [make_completion(900_000, "2025-01-01")],
    }
    store = TableStore(spark, tmp_path, make_tables(spark, **tables))

    assert values(load_catalog(store, catalog, NOW)) == [
        ("Pulire", False, 1, None, 1),
        ("Tarare", True, None, 4, 1),
    ]
    assert (
        values(load_catalog(store, catalog, NOW), "task_added", "rules_added")
        == [(False, 0)] * 2
    )
    assert values(store[TASKS], "title", "id > 900000", "active", "updated_at") == [
        ("Tarare", True, 1, NOW),
        ("pulire ", False, 0, datetime(2025, 1, 1, 8)),
    ]
    added_rules_df = store[RULES].filter("id > 2")
    assert values(
        added_rules_df,
        "kind",
        "interval_weeks",
        "interval_years",
        "active",
        "created_at",
    ) == [
        ("WEEKLY", 2, None, 1, NOW),
        ("YEARLY", None, 1, 1, NOW),
    ]


def test_setup_is_idempotent_within_calendar_year(spark, tmp_path, catalog):
    def run_setup_and_collect(as_of):
        store = TableStore(spark, tmp_path)
        set_up_maintenance(store, catalog, as_of)
        return {name: values(df) for name, df in store.items()}

    first_snapshot = run_setup_and_collect(NOW)
    assert {name: len(rows) for name, rows in first_snapshot.items()} == {
        TASKS: 2,
        RULES: 3,
        EVENTS: 2,
        NOTIFICATION_LOG: 0,
    }
    assert run_setup_and_collect(NOW) == first_snapshot
    next_due_df = spark.table(schedule.NEXT_DUE_VIEW)
    assert values(next_due_df, "next_due_at") == [
        datetime(2026, 1, 8, 8),
        datetime(2027, 6, 1, 8),
    ]
    assert len(run_setup_and_collect(datetime(2026, 1, 2))[EVENTS]) == 4


def test_baselines_support_month_and_fixed_date_overrides(spark, tmp_path):
    store = TableStore(
        spark,
        tmp_path,
        make_tables(spark, **{EVENTS: [make_completion(4, "2026-01-01 23:00")]}),
    )
    overrides = [{}, {"month": 3}, {"month": 3, "fixed_date": date(2025, 10, 30)}, {}]
    anchors = [
        {"task_id": task_id, **override}
        for task_id, override in enumerate(overrides, start=1)
    ]
    anchors = create_small_table(
        spark, anchors * 2, "task_id bigint, month int, fixed_date date"
    )

    assert values(
        baselines.load_baselines(store, anchors, NOW), "task_id", "done_at"
    ) == [
        (1, datetime(2026, 1, 1, 8)),
        (2, datetime(2026, 3, 1, 8)),
        (3, datetime(2025, 10, 30, 8)),
    ]
    assert baselines.load_baselines(store, anchors, NOW).isEmpty()
    assert len(set(values(store[EVENTS], "id"))) == 4


def test_reanchor_is_idempotent_and_preserves_other_tasks_and_years(spark, tmp_path):
    events = [
        make_completion(1, "2026-01-01"),
        make_completion(1, "2026-01-31 23:59:59"),
        make_completion(1, "2025-01-15"),
        make_completion(2, "2026-01-01"),
    ]
    store = TableStore(spark, tmp_path, make_tables(spark, **{EVENTS: events}))
    task_ids_df = spark.range(1, 2).toDF("task_id")
    new_anchor = datetime(2026, 6, 1, 8)

    assert values(baselines.reanchor(store, task_ids_df, NOW)) == [
        (1, 2, 1, 2, new_anchor)
    ]
    assert store.version == 1
    events_after = values(store[EVENTS])
    assert [event[1:3] for event in events_after] == [
        (1, datetime(2025, 1, 15)),
        (2, datetime(2026, 1, 1)),
        (1, new_anchor),
    ]
    assert values(baselines.reanchor(store, task_ids_df, NOW)) == [
        (1, 0, 0, 2, new_anchor)
    ]
    assert values(store[EVENTS]) == events_after


def test_purge_is_atomic_across_all_four_tables(spark, tmp_path, monkeypatch):
    tables = {
        TASKS: [{}, {"active": 2}],
        RULES: [make_rule(1, "WEEKLY", 1, active=0), make_rule(2, "WEEKLY", 1)],
        EVENTS: [make_completion(task_id, "2025-01-01") for task_id in (1, 2, 3)],
        NOTIFICATION_LOG: [{"task_id": 2}],
    }
    store = TableStore(spark, tmp_path, make_tables(spark, **tables))
    original_delete = Publication.delete

    def fail_on_events(publication, name, keys):
        if name == EVENTS:
            raise OSError("disk full")
        return original_delete(publication, name, keys)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Publication, "delete", fail_on_events)
        purge.delete_tasks(store, purge.inactive_tasks(store))
    assert store[TASKS].count() == 2

    assert (
        values(purge.delete_tasks(store, purge.inactive_tasks(store)), "rows_deleted")
        == [1] * 4
    )
    assert values(store[EVENTS], "task_id") == [1, 3]
    assert (
        values(purge.delete_tasks(store, purge.inactive_tasks(store)), "rows_deleted")
        == [0] * 4
    )


@pytest.mark.parametrize("deleted", [[], [2]])
@pytest.mark.parametrize(
    "job",
    [purge.delete_tasks, partial(baselines.reanchor, as_of=NOW)],
    ids=["purge", "reanchor"],
)
def test_later_export_adds_new_rows_without_restoring_deleted_rows(
    spark, tmp_path, job, deleted
):
    first_export = {TASKS: [{}, {}], EVENTS: [make_completion(2, "2026-01-01")]}
    task_ids_df = create_small_table(
        spark, [{"task_id": task_id} for task_id in deleted], "task_id bigint"
    )
    job(TableStore(spark, tmp_path, make_tables(spark, **first_export)), task_ids_df)

    later_export = {
        TASKS: [{}, {}, {}],
        EVENTS: [*first_export[EVENTS], make_completion(1, "2025-11-30")],
    }
    later_export[RULES] = [make_rule(1, "MONTHLY", 1), make_rule(3, "MONTHLY", 1)]
    store = TableStore(spark, tmp_path, make_tables(spark, **later_export))
    assert values(schedule.due_tasks(store, NOW, 7), "task_id") == [3]
    assert values(store[EVENTS].filter("id <= 2"), "id") == ([2] if deleted else [1, 2])


@pytest.mark.parametrize("table", [TASKS, RULES, EVENTS, NOTIFICATION_LOG])
def test_new_ids_do_not_collide_with_later_export_or_deleted_ids(
    spark, tmp_path, table
):
    def make_store(export_row_count):
        return TableStore(
            spark,
            tmp_path,
            {table: conform_to_table(spark.range(1, export_row_count + 1), table, NOW)},
        )

    def append_two_rows(store):
        new_df = conform_to_table(
            with_new_ids(spark.range(2).toDF("line"), ["line"], store, table),
            table,
            NOW,
        )
        with store.publish() as publication:
            return publication.append(table, new_df)

    to_delete_df = append_two_rows(make_store(3))
    with make_store(3).publish() as publication:
        publication.delete(table, to_delete_df.select("id"))
    append_two_rows(make_store(3))
    assert values(make_store(100_003)[table], "count(*)", "count(DISTINCT id)") == [
        (100_005, 100_005)
    ]


def test_setup_applies_fixed_baseline_date_to_catalog_task(spark, tmp_path, catalog):
    store = TableStore(spark, tmp_path)
    fixed_dates_df = create_small_table(
        spark,
        [{"task_id": 3, "fixed_date": date(2025, 10, 30)}],
        "task_id bigint, fixed_date date",
    )
    set_up_maintenance(store, catalog, NOW, fixed_dates_df)
    anchors = values(schedule.due_times(store), "title", "string(anchor)")
    assert anchors == [
        ("Pulire", "2026-01-01 08:00:00"),
        ("Tarare", "2025-10-30 08:00:00"),
    ]


def test_permanent_view_reflects_store_changes_and_ingested_exports(spark, tmp_path):
    def make_export(tasks, events):
        rules = [make_rule(task_id, "WEEKLY", 1) for task_id in (1, 2, 3)]
        return make_tables(spark, **{TASKS: tasks, RULES: rules, EVENTS: events})

    def read_view():
        return dict(
            values(
                spark.newSession().table(view_name),
                "task_id",
                "string(date(next_due_at))",
            )
        )

    with pytest.raises(ValueError, match="does not hold all"):
        schedule.serve_next_due(
            TableStore(spark, tmp_path, make_export([], [])), "plant"
        )
    intake.take_in(
        TableStore(spark, tmp_path), make_export([{}, {}, {"active": 0}], [])
    )
    view_name = schedule.serve_next_due(TableStore(spark, tmp_path), "plant")
    assert read_view() == {1: "2025-01-08", 2: "2025-01-08"}

    purge.delete_tasks(TableStore(spark, tmp_path), spark.range(2, 3).toDF("task_id"))
    baselines.load_baselines(
        TableStore(spark, tmp_path), spark.range(1, 2).toDF("task_id"), NOW
    )
    assert read_view() == {1: "2026-01-08"}
    for _ in range(2):
        store = TableStore(spark, tmp_path)
        intake.take_in(
            store,
            make_export(
                [{}, {}, {}],
                [make_completion(2, "2025-11-01"), make_completion(3, "2025-11-02")],
            ),
        )
        assert read_view() == {1: "2026-01-08", 3: "2025-11-09"}
        assert values(store[EVENTS], "task_id") == [1, 3]
