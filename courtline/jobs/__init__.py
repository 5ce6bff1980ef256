"""Batch jobs that combine operators, write their results and report rejected records."""
