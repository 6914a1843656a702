"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# 2**14 HyperLogLog registers: 16 KB per sketch, with a standard error of 0.8 percent.
REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch.

    Values are hashed first because ``hll_sketch_agg`` supports only a few types and ignores empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), REGISTER_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from a sketch, independent of insertion order.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch
    with itself switches to the estimator that uses only the registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
