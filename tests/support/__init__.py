"""Shared test helpers: row builders, assertions and pure-Python reference implementations of the jobs."""
