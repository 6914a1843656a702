"""Null-safe array expressions: null arrays are treated as empty, and null elements are dropped."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_distinct, coalesce, sort_array


def elements(array: Column | str) -> Column:
    """Return the non-null elements in their original order, or an empty array for null input."""
    return coalesce(array_compact(array), F.array())


def distinct_elements(array: Column | str) -> Column:
    """Return the distinct non-null elements in sorted order, or an empty array for null input."""
    return sort_array(array_distinct(elements(array)))
