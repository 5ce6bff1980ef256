"""Margin prediction models, walk-forward validation and comparison against the market."""
