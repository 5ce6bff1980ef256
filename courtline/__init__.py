"""Courtline: game results, bookmaker odds and margin models on Apache Spark."""

__version__ = "0.1.0"
