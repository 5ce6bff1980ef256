"""Readers that load stored tables, CSV folders, saved responses and saved pages into DataFrames."""
