"""Reusable DataFrame transformations: joins, ranks, splits, summaries, histograms and trend lines."""
