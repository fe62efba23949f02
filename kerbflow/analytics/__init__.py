"""Batch analyses of the feeds. Each takes DataFrames and returns a DataFrame."""
