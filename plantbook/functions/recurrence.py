"""Recurrence rules and next-occurrence calculation in wall-clock time."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr


class RuleKind(NamedTuple):
    """A rule kind's interval column and the length of one interval unit in days or months."""

    column: str
    unit: str
    length: int


# The four kinds of recurrence rule.
RULE_KINDS = {
    "INTERVAL_DAYS": RuleKind("interval_days", "DAY", 1),
    "WEEKLY": RuleKind("interval_weeks", "DAY", 7),
    "MONTHLY": RuleKind("interval_months", "MONTH", 1),
    "YEARLY": RuleKind("interval_years", "MONTH", 12),
}

# A step longer than ten thousand years cannot end within the years 1 to 9999, and could overflow a timestamp.
_MAX_STEP_BY_UNIT = {"DAY": 10_000 * 366, "MONTH": 10_000 * 12}


def get_rule_interval() -> Column:
    """Return the value of the interval column for the rule's kind, or null for an unknown kind."""
    cases = " ".join(
        f"WHEN '{name}' THEN {kind.column}" for name, kind in RULE_KINDS.items()
    )
    return expr(f"CASE kind {cases} END")


def step_length_sql(unit: str) -> str:
    """Build SQL for a rule's step in `unit` (DAY or MONTH); null if it uses the other unit or has no valid interval."""
    max_step = _MAX_STEP_BY_UNIT[unit]
    cases = " ".join(
        f"WHEN kind = '{name}' AND abs(bigint({kind.column})) <= {max_step // kind.length} "
        f"THEN {kind.column} * {kind.length}"
        for name, kind in RULE_KINDS.items()
        if kind.unit == unit
    )
    return f"CASE {cases} END"


def earliest_next_occurrence(anchor: str) -> Column:
    """Return the earliest timestamp obtained by adding one of the row's `day_steps` or `month_steps` to `anchor`.

    Steps preserve the time of day, and month steps clamp to the end of the month. Results outside the years 1 to
    9999 are ignored.
    """

    def add_steps_sql(steps: str, unit: str) -> str:
        return f"transform({steps}, step -> timestampadd({unit}, step, {anchor}))"

    candidates = f"concat({add_steps_sql('day_steps', 'DAY')}, {add_steps_sql('month_steps', 'MONTH')})"
    return expr(f"array_min(filter({candidates}, due -> year(due) BETWEEN 1 AND 9999))")
