"""Streaming jobs that update tables incrementally.

These jobs don't use watermarks because records can arrive weeks late and must not be dropped. State
is kept in RocksDB or in stored tables, and results do not depend on micro-batch boundaries or on
when a job is stopped and restarted.
"""
