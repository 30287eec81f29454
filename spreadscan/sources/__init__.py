"""Explicit schemas and readers for exchange and broker data."""
