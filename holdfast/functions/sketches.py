"""Approximate distinct counts in fixed memory using HyperLogLog (HLL) sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^14 registers give a standard error of 0.8%, so an estimate is practically always within 5%.
SKETCH_BITS = 14


def distinct_sketch(text: Column) -> Column:
    """Aggregate the distinct non-null values into a mergeable HLL sketch."""
    return hll_sketch_agg(when(text.isNotNull(), xxhash64(text)), SKETCH_BITS)
