"""Batch jobs that keep tables up to date. All are safe to rerun."""
