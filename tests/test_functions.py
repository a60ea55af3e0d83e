"""Unit tests for the shared column expressions using hand-picked inputs."""

import html
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal, localcontext

import pytest
from pyspark.sql.functions import col, concat_ws

from plantbook.functions import amounts, codes, dates, text
from plantbook.functions.document_types import classify_document_type
from plantbook.sources.tables import create_small_table
from tests.support import NOW, records


@pytest.fixture
def evaluate(spark):
    """Provide a function that evaluates a column expression for each input tuple, preserving order."""

    def evaluate_expression(expression, schema, inputs):
        column_names = [field.split()[0] for field in schema.split(", ")]
        df = create_small_table(
            spark, [dict(zip(column_names, row)) for row in inputs], schema
        )
        return [row["result"] for row in records(df.select(expression.alias("result")))]

    return evaluate_expression


def test_join_key_ignores_case_accents_and_trailing_spaces(evaluate):
    cases = {
        ("a1-tè ", "A1-TE"): True,
        ("café", "CAFÉ"): True,
        ("ñçšőά", "NCSOΑ"): True,
        ("", "  "): True,
        (" A", "A"): False,
        ("A\t", "A"): False,
        (None, None): None,
    }
    assert evaluate(
        codes.build_join_key("a") == codes.build_join_key("b"),
        "a string, b string",
        cases,
    ) == list(cases.values())


def test_composite_join_keys_do_not_collide(evaluate):
    keys = evaluate(
        codes.build_join_key("a", "b"),
        "a string, b string",
        [("1x", "2"), ("1", "x2"), ("1", "2"), ("12", "")],
    )
    assert len(set(keys)) == 4


def test_null_or_zero_exchange_rate_is_treated_as_euro(evaluate):
    inputs = [
        (Decimal(100), rate) for rate in (None, Decimal(0), Decimal("0.9215"))
    ] + [(None, Decimal(2))]
    results = evaluate(
        amounts.convert_to_euro("total"),
        "total decimal(18,8), eurocambio decimal(18,6)",
        inputs,
    )
    assert results == [100, 100, Decimal("92.15"), None]


def test_exact_product_preserves_fourteen_decimal_places(evaluate):
    totals = ("12345678901234567890.12345678", "-0.00000001", "-7.5", "0")
    inputs = [(Decimal(total), Decimal("1.000001")) for total in totals]
    with localcontext(prec=60):
        expected = [total * factor for total, factor in inputs]
    assert (
        evaluate(
            amounts.exact_product("a", "b"), "a decimal(28,8), b decimal(18,6)", inputs
        )
        == expected
    )


def test_invoices_have_no_direction_and_inbound_documents_are_unclassified(evaluate):
    labels = concat_ws(" ", *classify_document_type("code").values())
    assert evaluate(
        labels, "code string", [("OX",), ("FB",), ("DT",), ("NA",), ("ZZ",)]
    ) == [
        "ORDINE OUT 1 0 0",
        "FATTURA OTHER 0 1 0",
        "DDT OUT 0 0 1",
        "ALTRO IN 0 0 0",
        "ALTRO OTHER 0 0 0",
    ]


def test_date_key_is_null_outside_calendar_range(evaluate):
    days = [
        (date(2014, 12, 31),),
        (date(2015, 1, 1),),
        (date(2035, 12, 31),),
        (date(2036, 1, 1),),
        (None,),
    ]
    assert evaluate(dates.date_key("day"), "day date", days) == [
        None,
        20150101,
        20351231,
        None,
        None,
    ]


def test_working_days_between_matches_brute_force(evaluate):
    ranges = [
        (date(2025, 1, start), date(2025, 1, start + length))
        for start in range(1, 8)
        for length in range(16)
    ]
    expected = [
        sum((a + timedelta(n + 1)).weekday() < 5 for n in range((b - a).days))
        for a, b in ranges
    ]
    assert (
        evaluate(dates.working_days_between("a", "b"), "a date, b date", ranges)
        == expected
    )


def test_horizon_ends_at_midnight_and_lookback_is_inclusive(evaluate):
    second = timedelta(seconds=1)
    midnight = datetime(2025, 12, 8)
    week_ago = NOW - timedelta(days=7)
    in_horizon = evaluate(
        dates.within_horizon("t", NOW, 7),
        "t timestamp_ntz",
        [(midnight,), (midnight + second,)],
    )
    in_lookback = evaluate(
        dates.within_lookback("t", NOW, 7),
        "t timestamp_ntz",
        [(week_ago,), (week_ago - second,)],
    )
    assert in_horizon == in_lookback == [True, False]


def test_wall_clock_functions_ignore_dst_gap(evaluate):
    inputs = [(datetime(2024, 3, 30, 2, 30), datetime(2024, 3, 31, 2, 30, 0, 900_000))]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(dates.format_wall_clock_time(col("b")), schema, inputs) == [
        "2024-03-31 02:30:00"
    ]
    assert evaluate(dates.seconds_between("a", "b"), schema, inputs) == [86_400]


def test_sql_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="wall-clock"):
        dates.sql_literal(NOW.replace(tzinfo=UTC))


def test_add_months_clamps_to_month_end():
    assert dates.add_months(date(2024, 1, 31), 1) == date(2024, 2, 29)
    assert dates.add_months(date(2024, 2, 29), -12) == date(2023, 2, 28)


def test_clean_addresses_deduplicates_keeping_first_occurrences_in_order(evaluate):
    # These email addresses are fictitious.
    inputs = [
        (" A@example.com, ,b@example.com\t,a@EXAMPLE.com, à@example.com\r\n",),
        (" , ",),
        (None,),
    ]
    cleaned = text.clean_addresses(text.split_addresses("addresses"))
    expected = [["A@example.com", "b@example.com", "à@example.com"], [], []]
    assert evaluate(cleaned, "addresses string", inputs) == expected
    assert (
        evaluate(text.clean_addresses(cleaned), "addresses string", inputs) == expected
    )


def test_html_cell_escapes_reversibly_and_renders_null_as_dash(evaluate):
    value = "a<b & 'c' \"&amp;\">"
    escaped, empty, null = evaluate(
        text.html_cell(col("value")), "value string", [(value,), ("",), (None,)]
    )
    assert escaped == "<td>a&lt;b &amp; &#39;c&#39; &quot;&amp;amp;&quot;&gt;</td>"
    assert html.unescape(escaped[4:-5]) == value
    assert (empty, null) == ("<td></td>", "<td>—</td>")
