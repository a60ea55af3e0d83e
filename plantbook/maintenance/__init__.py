"""Recurring maintenance: computing due dates, recording completed tasks, and loading the maintenance plan."""
