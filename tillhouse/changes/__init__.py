"""Incremental processing of order updates and late-arriving payments."""
