"""Approximate distinct counts using HyperLogLog sketches, which can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%. Nearly exact at low cardinality.
_LOG2_REGISTERS = 14


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate non-null integers or non-empty strings into a HyperLogLog sketch."""
    return F.hll_sketch_agg(values, _LOG2_REGISTERS)


def estimate_distinct_count(sketches: Column | str) -> Column:
    """Merge the sketches in a group and estimate their combined distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
