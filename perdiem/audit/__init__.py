"""Audit reports on data completeness, consistency and spend."""
