"""Detect, store and analyze price spreads between crypto exchanges with Spark."""

__version__ = "0.1.0"
