"""Defaults shared by the jobs. Jobs never read the system clock; the run time is always passed as an argument."""

from datetime import datetime

# Default `as_of` wall-clock time for the folder-level queries.
REPORTING_TIME = datetime(2025, 12, 1, 8, 0)

# Lookahead window for due tasks, and throttle window for suppressing repeat reminders.
HORIZON_DAYS = 7
THROTTLE_DAYS = 7
