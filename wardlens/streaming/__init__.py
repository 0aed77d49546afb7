"""Structured Streaming jobs that incrementally update tables from live streams.

Clinical records can be corrected or backfilled weeks later and must still be processed, so these jobs do not use
watermarks. State is kept on disk, in RocksDB or Parquet, and late-arriving rows update the affected results.
"""
