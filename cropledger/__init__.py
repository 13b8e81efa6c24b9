"""Validated loads, audits and yield reporting for greenhouse farm data, on Apache Spark."""

__version__ = "0.1.0"
