"""Reusable DataFrame operators: ordering, summaries, reshaping, regression, models."""
