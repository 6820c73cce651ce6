"""Structured Streaming jobs that keep the store and its views up to date.

Payments can be corrected months later and bills can be future-dated, so the jobs use no watermarks
and never drop late data. State therefore grows with the number of keys. Per-key state is kept small
and stored in RocksDB rather than on the executor heap.
"""
