"""Halfstar: load, split, explore and model movie ratings on Apache Spark."""
