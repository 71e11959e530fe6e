"""Incremental jobs that merge a new batch into existing tables instead of rebuilding them.

Each job is idempotent, so a failed run can be retried with the same batch. Concurrent writes to
the same table are not supported.
"""
