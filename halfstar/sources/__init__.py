"""Data sources and sinks: stored tables, raw text files, output directories and scratch space."""
