"""Tests for digests, the outbox and the reminder job. All email addresses are fictitious."""

from dataclasses import replace
from datetime import timedelta

import pytest

from plantbook.maintenance.intake import take_in
from plantbook.plans import daily, reminder_run
from plantbook.plans.reminder_run import (
    Counters,
    ReminderSettings,
    listed_tasks,
    run_reminders,
)
from plantbook.reminders import deliveries, digests
from plantbook.reminders.log import logged_since
from plantbook.reminders.outbox import (
    DEFAULT_BODIES,
    OUTBOX,
    OUTBOX_PAGES,
    Sender,
    build_envelopes,
    hold_all,
    enqueue_messages,
)
from plantbook.reminders.recipients import DistributionList
from plantbook.sources.schemas import (
    EVENTS,
    MAIL_MESSAGES,
    MAIL_OUTCOMES,
    MAIL_TASKS,
    NOTIFICATION_LOG,
    RULES,
    TASKS,
)
from plantbook.sources.store import TableStore
from plantbook.sources.tables import create_small_table
from tests.support import (
    NOW,
    get_file_mtimes,
    make_tables,
    get_partition_filters,
    records,
    make_rule,
    values,
)

OWNER_SETTINGS = ReminderSettings(NOW)
DISTRIBUTION_LIST_SETTINGS = ReminderSettings(
    NOW,
    distribution=DistributionList("Ada@example.com, ada@example.com", "cc@example.com"),
)


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with five overdue tasks: three owned by Ada (one throttled), one undeliverable and one unassigned."""
    tasks = [(1, "b"), (1, "A<"), (1, "throttled"), (2, "dead"), (None, "nobody")]
    tables = {
        TASKS: [
            {"responsible_operator_id": owner_id, "title": title}
            for owner_id, title in tasks
        ],
        RULES: [make_rule(task_id, "WEEKLY", 1) for task_id in range(1, 6)],
        NOTIFICATION_LOG: [
            {
                "task_id": 3,
                "recipient_email": "ADA@example.com ",
                "sent_at": NOW - timedelta(days=7),
            }
        ],
        "operators": [
            {"email": " ada@example.com\n"},
            {"email": "gone@example.INVALID"},
        ],
    }
    return TableStore(spark, tmp_path, make_tables(spark, **tables))


def reopen_store(store):
    return TableStore(store.spark, store.root, store.base)


def get_outbox_with_pages(store):
    return store[OUTBOX].join(store[OUTBOX_PAGES], "message_id")


def simulate_failure_at(step, store, settings, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(reminder_run, step, None)
        run_reminders(store, settings)


def test_digest_renders_placeholder_when_empty_and_dash_for_null_cell(spark):
    schema = "tasks array<struct<task_id:bigint,title:string,next_due_at:timestamp_ntz,area:string>>"
    df = create_small_table(
        spark,
        [{"tasks": []}, {"tasks": [{"task_id": 1, "next_due_at": NOW, "area": ""}]}],
        schema,
    )
    empty_page, single_task_page = records(
        digests.render_pages(
            df.selectExpr("tasks", "1 AS page", "1 AS page_count"), NOW, 7
        )
    )
    assert empty_page["rows_html"] == digests.NO_TASKS_ROW
    assert (
        single_task_page["rows_html"]
        == "<tr><td>1</td><td>—</td><td>2025-12-01 08:00:00</td><td></td></tr>"
    )
    assert single_task_page["rows_html"] in single_task_page["html"]
    assert (
        empty_page["html"].count("<th>") == 4
        and "7 giorni" in empty_page["html"]
        and "2025-12-01 08:00" in empty_page["html"]
    )


def test_high_volume_recipient_gets_full_pages_concatenated_in_due_order(strained):
    reminders_df = strained.range(100).selectExpr(
        "if(id < 95, 'busy@example.com', 'idle@example.com') AS recipient_email",
        "id AS task_id",
        "'' AS title",
        "timestampadd(DAY, int(-id), TIMESTAMP_NTZ '2025-12-01') AS next_due_at",
        "'' AS area",
    )
    pages_df = digests.digest_pages(reminders_df, page_size=8)
    assert values(pages_df.filter("page_count = 12"), "page", "size(tasks)") == [
        (n, 8) for n in range(1, 12)
    ] + [(12, 7)]
    assert values(digests.concat_pages(pages_df, "tasks"), "tasks.task_id") == [
        [*range(94, -1, -1)],
        [*range(99, 94, -1)],
    ]


def test_recipients_are_deduplicated_per_field_and_unaddressed_messages_are_rejected(
    spark, tmp_path
):
    messages = [
        {
            "message_id": "1",
            "to": [" A@example.com", "b@example.com", "a@EXAMPLE.com"],
            "bcc": ["b@example.com"],
        },
        {"message_id": "2", "to": [" ", None], "html_body": "<p>Ciao</p>"},
    ]
    messages_df = create_small_table(
        spark,
        messages,
        "message_id string, to array<string>, bcc array<string>, html_body string",
    )
    envelopes_df = build_envelopes(
        messages_df, Sender("mail@example.com", "Officina", reply_to="capo@example.com")
    )
    assert values(envelopes_df, "status", "recipient_count") == [
        ("queued", 3),
        ("rejected", 0),
    ]

    with TableStore(spark, tmp_path).publish() as publication:
        enqueue_messages(publication, envelopes_df)
    (queued,) = records(get_outbox_with_pages(TableStore(spark, tmp_path)))
    assert (queued["from_header"], queued["reply_to"]) == (
        "Officina <mail@example.com>",
        "capo@example.com",
    )
    assert (queued["to_header"], queued["cc_header"]) == (
        "A@example.com, b@example.com",
        None,
    )
    assert DEFAULT_BODIES.items() <= queued.items()


def test_owners_are_reminded_once_and_undeliverable_address_does_not_block_others(
    store,
):
    assert run_reminders(store, OWNER_SETTINGS).counters == Counters(5, 2, 1, 1)
    assert run_reminders(reopen_store(store), OWNER_SETTINGS).counters == Counters(
        5, 1, 0, 1
    )

    store = reopen_store(store)
    messages = values(get_outbox_with_pages(store), "to_header", "task_ids")
    assert messages == [("ada@example.com", [2, 1]), ("gone@example.INVALID", [4])]
    assert (
        store[OUTBOX_PAGES].filter("contains(html_body, '<td>A&lt;</td>')").count() == 1
    )
    assert values(store[NOTIFICATION_LOG], "task_id", "reason") == [
        (1, "due_time"),
        (2, "due_time"),
        (3, None),
    ]
    assert len(set(values(store[NOTIFICATION_LOG], "id"))) == 3
    assert store[EVENTS].isEmpty()

    run_after_throttle = run_reminders(
        store, replace(OWNER_SETTINGS, as_of=NOW + timedelta(seconds=1))
    )
    assert values(run_after_throttle.logged, "task_id") == [3]


@pytest.mark.parametrize("step", ["_queue_messages", "_deliver", "_log_deliveries"])
@pytest.mark.parametrize(
    ("settings", "delay", "counters", "logged"),
    [
        (OWNER_SETTINGS, 0, Counters(5, 2, 1, 1), [1, 2]),
        (OWNER_SETTINGS, 60, Counters(5, 2, 1, 1), [1, 2]),
        (DISTRIBUTION_LIST_SETTINGS, 60, Counters(5, 1, 1, 0), [1, 2, 4, 5]),
    ],
    ids=["owners", "owners later", "list later"],
)
def test_interrupted_run_resumes_without_duplicates(
    store, monkeypatch, step, settings, delay, counters, logged
):
    simulate_failure_at(
        step,
        store,
        replace(settings, as_of=NOW - timedelta(seconds=delay)),
        monkeypatch,
    )
    reopened_store = reopen_store(store)
    run = run_reminders(reopened_store, settings)
    assert (run.counters, values(run.logged, "task_id")) == (counters, logged)
    assert reopened_store[OUTBOX].count() == counters.distinct_recipients
    assert reopened_store[NOTIFICATION_LOG].count() == 1 + len(logged)
    assert reopened_store[reminder_run.DELIVERIES].filter("delivered").count() == 1


def test_next_day_run_completes_and_counts_interrupted_run(store, monkeypatch):
    simulate_failure_at("_log_deliveries", store, OWNER_SETTINGS, monkeypatch)
    run = run_reminders(store, replace(OWNER_SETTINGS, as_of=NOW + timedelta(days=1)))
    assert run.counters == Counters(5, 3, 2, 1)
    assert values(logged_since(store, NOW.date()), "task_id", "day(sent_at)") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert "sent_week" in get_partition_filters(logged_since(store, NOW.date()))


def test_daily_rerun_after_failed_rebuild_does_not_resend_to_distribution_list(
    store, monkeypatch
):
    monkeypatch.setattr(daily, "rebuild", None)
    for delay in (0, 60):
        run = daily.run_daily(
            reopen_store(store),
            replace(DISTRIBUTION_LIST_SETTINGS, as_of=NOW + timedelta(seconds=delay)),
        )
        assert run.failed_jobs == ("warehouse",)
    assert reopen_store(store)[OUTBOX].count() == 1


def test_run_with_outcomes_logs_only_confirmed_messages_and_retries_failures(
    spark, store
):
    def make_outcomes(**delivered_by_name):
        messages = (
            records(store.batch_rows(OWNER_SETTINGS.run_id, OUTBOX))
            if delivered_by_name
            else []
        )
        statuses = [
            (
                message["message_id"],
                delivered_by_name[message["to_header"].partition("@")[0]],
            )
            for message in messages
        ]
        rows = [
            {"message_id": message_id, "reported_at": NOW, "delivered": delivered}
            for message_id, delivered in statuses
        ]
        return create_small_table(
            spark,
            rows,
            "message_id string, reported_at timestamp_ntz, delivered boolean",
        )

    assert run_reminders(
        store, OWNER_SETTINGS, outcomes=make_outcomes()
    ).counters == Counters(5, 2, 0, 2)
    next_day_settings = replace(OWNER_SETTINGS, as_of=NOW + timedelta(days=1))
    run_reminders(
        store, next_day_settings, outcomes=make_outcomes(ada=False, gone=True)
    )
    assert values(logged_since(store, NOW.date()), "task_id", "sent_at") == [(4, NOW)]
    assert values(listed_tasks(store, next_day_settings), "task_id") == [1, 2, 3]


def mail(spark, messages, outcomes):
    """Build a mail export of messages to Ada, queued an hour apart about 30 days before NOW.

    `messages` maps message IDs to task IDs; `outcomes` holds (message_id, delivered) pairs.
    """
    queued_at_by_id = {
        message_id: NOW - timedelta(days=30, hours=-message_id)
        for message_id in [*messages, 99]
    }
    recipient = {"recipient_email": "Ada@example.com "}
    tables = {
        MAIL_MESSAGES: [
            {
                "message_id": message_id,
                "queued_at": queued_at_by_id[message_id],
                **recipient,
            }
            for message_id in messages
        ],
        MAIL_TASKS: [
            {"message_id": message_id, "task_id": task_id}
            for message_id, task_ids in messages.items()
            for task_id in task_ids
        ],
        MAIL_OUTCOMES: [
            {
                "message_id": message_id,
                "reported_at": queued_at_by_id[message_id],
                "delivered": delivered,
            }
            for message_id, delivered in outcomes
        ],
    }
    return deliveries.Mail.exported(make_tables(spark, **tables))


def test_deliveries_are_logged_once_including_late_arrivals_and_unmatched_outcomes_are_quarantined(
    spark, store
):
    messages = {1: [1, 1, 77], 2: [1], 3: [1, 2], 4: [5]}
    outcomes = [(1, False), (1, True), (2, True), (4, False), (99, True)]
    first_run = deliveries.log_delivered(store, mail(spark, messages, outcomes))
    assert first_run.counts == {"delivered": 2, "failed": 1, "pending": 1}
    assert values(first_run.rows, "message_id", "task_id") == [(1, 1), (2, 1)]

    second_run = deliveries.log_delivered(
        store, mail(spark, messages, [*outcomes, (3, True)])
    )
    assert values(second_run.rows, "message_id", "task_id") == [(3, 2)]
    assert len(set(values(store[NOTIFICATION_LOG], "id"))) == 4
    assert values(store[deliveries.UNMATCHED_OUTCOMES], "message_id") == ["99"]


def test_retries_only_latest_message_per_open_task_until_address_reaches_failure_limit(
    spark, store
):
    messages = {1: [1, 2, 3, 4], 2: [1, 3], 3: [2], 4: []}
    failures = [(1, False), (2, False)]
    retry_plan_df = deliveries.plan_retries(
        store, mail(spark, messages, failures), NOW, 7, 7
    )
    assert values(retry_plan_df, "message_id", "verdict") == [
        (1, "obsolete"),
        (2, "retry"),
        (3, "wait"),
        (4, "obsolete"),
    ]
    assert values(store[deliveries.RETRIES], "message_id", "task_id") == [(2, 1)]

    retry_plan_df = deliveries.plan_retries(
        store, mail(spark, messages, [*failures, (4, False)]), NOW, 7, 7
    )
    assert values(retry_plan_df.filter("message_id = 2"), "verdict") == ["fix_address"]
    assert values(store[deliveries.FAILING_ADDRESSES]) == [("ada@example.com", 3)]
    assert store[deliveries.RETRIES].isEmpty() and store[NOTIFICATION_LOG].count() == 1


def test_distribution_list_gets_all_due_tasks_but_only_unthrottled_to_addresses_are_logged(
    store,
):
    failed_run = run_reminders(store, DISTRIBUTION_LIST_SETTINGS, transport=hold_all)
    assert failed_run.counters == Counters(5, 1, 0, 1) and failed_run.logged.isEmpty()

    retry_run = run_reminders(store, DISTRIBUTION_LIST_SETTINGS)
    assert retry_run.counters == Counters(5, 1, 1, 0)
    assert values(retry_run.logged, "task_id", "recipient_email") == [
        (task_id, "Ada@example.com") for task_id in (1, 2, 4, 5)
    ]
    assert run_reminders(store, DISTRIBUTION_LIST_SETTINGS).logged.isEmpty()
    messages = values(get_outbox_with_pages(store), "envelope", "task_ids")
    assert messages == [(["Ada@example.com", "cc@example.com"], [2, 1, 4, 5, 3])]


def test_paginated_message_has_one_outbox_row_and_pages_concatenate_to_full_body(store):
    paged_settings = replace(DISTRIBUTION_LIST_SETTINGS, page_size=2)
    assert run_reminders(store, paged_settings).counters == Counters(5, 1, 1, 0)
    assert store[OUTBOX].count() == 1
    pages = values(
        get_outbox_with_pages(store), "page", "page_count", "message_id", "html_body"
    )
    assert [page[:2] for page in pages] == [(1, 3), (2, 3), (3, 3)]
    assert len({page[2] for page in pages}) == 1
    assert values(listed_tasks(store, paged_settings), "position", "task_id") == list(
        enumerate([2, 1, 4, 5, 3], start=1)
    )

    run_reminders(store, DISTRIBUTION_LIST_SETTINGS)
    assert values(
        store.batch_rows(DISTRIBUTION_LIST_SETTINGS.run_id, OUTBOX_PAGES), "html_body"
    ) == ["".join(page[3] for page in pages)]


def test_run_refreshes_ingested_exports_before_sending_reminders(spark, store):
    take_in(TableStore(spark, store.root), make_tables(spark))
    assert run_reminders(reopen_store(store), OWNER_SETTINGS).counters == Counters(
        5, 2, 1, 1
    )


def test_dry_runs_write_nothing(store):
    assert run_reminders(store, OWNER_SETTINGS, dry_run=True).counters == Counters(
        5, 2, 0, 2
    )
    assert run_reminders(
        store, DISTRIBUTION_LIST_SETTINGS, dry_run=True
    ).counters == Counters(5, 1, 0, 1)
    assert not get_file_mtimes(store.root)


def test_empty_distribution_list_skips_message_and_logs_nothing(store):
    run = run_reminders(
        store, replace(DISTRIBUTION_LIST_SETTINGS, distribution=DistributionList(" , "))
    )
    assert run.counters == Counters(5, 0, 0, 1)
    assert run.logged.isEmpty() and store[OUTBOX].isEmpty()


def test_no_message_is_queued_when_no_tasks_are_due(store):
    assert run_reminders(
        store, replace(DISTRIBUTION_LIST_SETTINGS, as_of=NOW.replace(year=2020))
    ).counters == Counters(0, 0, 0, 0)
    assert store[OUTBOX].isEmpty()
