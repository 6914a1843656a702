"""Column expressions for strings, exact monetary arithmetic and UTC dates.

Functions ending in ``_sql`` return SQL strings, so that stored views and DataFrames share one definition.
"""
