"""Kerbflow: ingest, replicate and analyse city telemetry on Apache Spark."""

__version__ = "0.1.0"
