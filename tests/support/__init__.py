"""Shared test utilities: naive reference implementations, edge-case data and comparison helpers."""
