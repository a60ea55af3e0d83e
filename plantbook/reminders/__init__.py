"""Reminders for due maintenance tasks: recipients, throttling, message content and response tracking."""
