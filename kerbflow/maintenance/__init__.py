"""Batch jobs that load, repair, compact and catalog data lake datasets."""
