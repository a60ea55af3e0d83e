"""Scheduled jobs. Each reads the source tables, runs several steps and publishes to a store."""
