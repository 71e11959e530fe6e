"""Structured Streaming jobs that resume from their checkpoints with exactly-once semantics.

Records and their duplicates can arrive years late, so none of the jobs uses a watermark.
State therefore grows with the data; it is kept small per record and stored in RocksDB.
"""
