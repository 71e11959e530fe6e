"""Domain-independent DataFrame operators that take column names as arguments.

Each operator stays exact and distributed under heavy key skew.
"""
