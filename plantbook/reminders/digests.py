"""Group each recipient's due tasks into an ordered digest and render it as HTML.

A recipient can have any number of tasks, so digests are paginated to bound the row size. The full HTML of a digest
is the concatenation of its pages.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    expr,
    lit,
    transform,
    when,
)

from plantbook.functions.dates import format_wall_clock_time
from plantbook.functions.text import html_cell
from plantbook.maintenance.schedule import due_order
from plantbook.operators.relational import named, summarize
from plantbook.operators.running import RunningAggregate, with_running_aggregates
from plantbook.reminders.recipients import filter_unthrottled, with_owner_address
from plantbook.sources.scratch import materialize
from plantbook.sources.tables import Tables

PAGE_SIZE = 1_000

# Digest email templates.
SUBJECT = "Scadenze entro {horizon_days} giorni ({as_of:%Y-%m-%d})"
BODY_START = (
    "<html><head><style>th, td {{ padding: 2px 12px; text-align: left }}</style></head><body>"
    "<p>Interventi scaduti o da eseguire entro {horizon_days} giorni, al {as_of:%Y-%m-%d %H:%M}.</p>"
    "<table><tr><th>N.</th><th>Intervento</th><th>Scadenza</th><th>Area</th></tr>"
)
BODY_END = "</table></body></html>"
NO_TASKS_ROW = '<tr><td colspan="4">Nessun intervento in scadenza</td></tr>'


def owner_reminders(
    due_tasks: DataFrame, tables: Tables, as_of: datetime, throttle_days: int
) -> DataFrame:
    """Return the unthrottled due tasks whose owner has an email address, added as `recipient_email`."""
    return filter_unthrottled(
        with_owner_address(due_tasks, tables["operators"]), tables, as_of, throttle_days
    )


def digest_pages(reminders: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per `recipient_email` and `page` (1 to `page_count`) with up to `page_size` `tasks` in due order."""
    task_columns = ["task_id", "title", "next_due_at", "area"]
    numbered = with_running_aggregates(
        materialize(reminders.select("recipient_email", *task_columns)),
        ["recipient_email"],
        due_order(),
        position=RunningAggregate("sum", "1"),
        task_count=RunningAggregate("sum", "1", rows="group"),
    )
    return summarize(
        numbered,
        ["recipient_email", *named(page=f"int((position - 1) div {page_size} + 1)")],
        page_count=f"int((max(task_count) - 1) div {page_size} + 1)",
        tasks=f"sort_array(collect_list(struct(position, struct({', '.join(task_columns)}) AS task))).task",
    )


def render_pages(pages: DataFrame, as_of: datetime, horizon_days: int) -> DataFrame:
    """Add `subject`, `rows_html` (escaped table rows) and `html` (the page's body fragment) to each page."""
    return _with_subject_and_body(
        _with_rows_html(pages),
        as_of,
        horizon_days,
        expr("page = 1"),
        expr("page = page_count"),
    )


def render_full_digests(
    pages: DataFrame, as_of: datetime, horizon_days: int
) -> DataFrame:
    """Render like `render_pages`, but combine the pages into one row per recipient using `concat_pages`."""
    return _with_subject_and_body(
        concat_pages(_with_rows_html(pages), "rows_html"),
        as_of,
        horizon_days,
        lit(True),
        lit(True),
    )


def concat_pages(pages: DataFrame, column: str) -> DataFrame:
    """Concatenate a string or array column in page order, returning one row per recipient.

    Intended for previews. Row size grows with the recipient's task count, so the reminder job keeps pages separate.
    """
    sorted_values_sql = f"sort_array(collect_list(struct(page, {column}))).{column}"
    concat_sql = (
        f"array_join({sorted_values_sql}, '')"
        if dict(pages.dtypes)[column] == "string"
        else f"flatten({sorted_values_sql})"
    )
    return summarize(pages, ["recipient_email"], **{column: concat_sql})


def _with_rows_html(pages: DataFrame) -> DataFrame:
    rows_html = when(
        expr("size(tasks) > 0"), array_join(transform("tasks", _render_table_row), "")
    ).otherwise(NO_TASKS_ROW)
    return pages.withColumn("rows_html", rows_html)


def _with_subject_and_body(
    pages: DataFrame,
    as_of: datetime,
    horizon_days: int,
    is_first: Column,
    is_last: Column,
) -> DataFrame:
    template_args = {"as_of": as_of, "horizon_days": horizon_days}
    html = concat_ws(
        "",
        when(is_first, BODY_START.format(**template_args)),
        "rows_html",
        when(is_last, BODY_END),
    )
    return pages.withColumns(
        {"subject": lit(SUBJECT.format(**template_args)), "html": html}
    )


def _render_table_row(task: Column) -> Column:
    cells = (
        task.task_id,
        task.title,
        format_wall_clock_time(task.next_due_at),
        task.area,
    )
    return concat(lit("<tr>"), *map(html_cell, cells), lit("</tr>"))
