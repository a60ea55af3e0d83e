"""Tests for the stock reports, using hand-calculated edge cases."""

from datetime import timedelta
from decimal import Decimal

import pytest

from plantbook.stock import queries
from tests.support import NOW, codes, documents, values


def date_days_ago(days: int):
    return NOW.date() - timedelta(days)


def make_movement(days_ago: int, quantity, **columns) -> dict:
    return {
        "codicearti": "a",
        "magazzino": "m",
        "datamov": date_days_ago(days_ago),
        "quantita": quantity,
        "qtacar": 1,
        **columns,
    }


@pytest.fixture
def report(on):
    master_tables = {"magart": codes(*"ABCD"), "magana": codes("M")}
    return lambda query, *magmov, **extra_tables: values(
        on(query, magmov=magmov, **master_tables, **extra_tables)
    )


def test_monthly_flow_ignores_flags_and_groups_unknown_codes(report):
    rows = [
        make_movement(1, 2, qtascar=1),
        make_movement(30, 3, valore=9),
        *(make_movement(1, None, magazzino=code) for code in ("?", None)),
    ]
    assert report(queries.stock_flow_by_month, *rows) == [
        ("2025-11", "M", None, None, None, 2, 5, 9),
        ("2025-11", None, None, None, None, 2, None, None),
    ]


def test_ledger_resets_negative_streak_at_zero_balance_and_excludes_today(report):
    rows = [
        make_movement(5, -2),
        make_movement(4, 1),
        make_movement(3, 1),
        make_movement(1, 4, qtacar=None, qtascar=1),
        make_movement(0, 99),
    ]
    assert [row[2:] for row in report(queries.stock_ledger, *rows)] == [
        (date_days_ago(5), -2, -2, date_days_ago(5)),
        (date_days_ago(4), 1, -1, date_days_ago(5)),
        (date_days_ago(3), 1, 0, None),
        (date_days_ago(1), -4, -4, date_days_ago(1)),
    ]


def test_aging_bucket_upper_bounds_of_90_and_365_days_are_inclusive(report):
    receipts = [
        make_movement(90, 1),
        make_movement(91, 2),
        make_movement(365, 4),
        make_movement(366, 8),
        make_movement(900, 16),
    ]
    assert report(queries.stock_aging_fifo, *receipts, make_movement(2, -19)) == [
        ("A", "M", 12, 1, 6, 5, date_days_ago(366))
    ]


def test_valuation_rounds_half_cents_away_from_zero_and_does_not_overflow(report):
    max_decimal = "999999999999.999999"
    stock = {
        "A": ("0.5", "0.01"),
        "B": ("-0.5", "0.01"),
        "C": ("0.499999", "0.01"),
        "D": (max_decimal, max_decimal),
    }
    rows = [
        make_movement(1, quantity, codicearti=code, ultcosto=cost)
        for code, (quantity, cost) in stock.items()
    ]
    expected = ["0.01", "-0.01", "0.00", "999999999999999998000000.00"]
    assert [row[-1] for row in report(queries.stock_valuation, *rows)] == list(
        map(Decimal, expected)
    )


def test_moving_average_cost_gives_negative_stock_zero_weight(report):
    rows = [
        make_movement(9, 10, ultcosto=100),
        make_movement(8, -15),
        make_movement(7, 10, ultcosto=2),
        make_movement(6, 15, ultcosto=6),
    ]
    assert report(queries.moving_average_cost, *rows) == [("A", 20, 3, 5.0)]


def test_availability_caps_daily_settlement_at_open_quantity_and_falls_back_to_reason_code(
    on,
):
    def make_commitment(days_ago, quantity, **flags):
        return make_movement(days_ago, quantity, qtacar=0, **flags)

    magmov = [
        make_movement(9, 10, ordin=-1),
        make_commitment(8, 6, ordin=1),
        make_commitment(7, 4, codcausale="IMP"),
    ]
    master_tables = {
        "magart": codes("A"),
        "magana": codes("M"),
        "caumag": codes("IMP", ppimpegn="+"),
    }
    availability = on(queries.stock_availability, magmov=magmov, **master_tables)
    assert values(
        availability, "on_hand", "ordered", "reserved", "available", "projected"
    ) == [(10, 6, 4, 6, 12)]
