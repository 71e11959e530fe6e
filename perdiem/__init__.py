"""Spark jobs that turn travel-expense source files into tables for spending audits."""

__version__ = "0.1.0"
