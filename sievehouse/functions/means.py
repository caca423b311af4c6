"""Means of numeric strings, computed from partial sums that can be weighted and merged in any order.

Floating-point summation is order-dependent, so two equal means could differ in the last digit and
fail to tie. Values are therefore summed in fixed point, scaled by 10^9. Only values that exceed the
fixed-point range or scale are accumulated in a floating-point remainder.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sievehouse.functions.casts import to_number

MEAN_STATE_COLUMNS = ("n_numbers", "billionths", "remainder")
MEAN_STATE_SCHEMA = "n_numbers bigint, billionths decimal(38,0), remainder double"

_BILLION = 1_000_000_000
_FIXED_POINT_PATTERN = r"^[+-]?0*[0-9]{1,9}(\.[0-9]{1,9}0*)?\z"


def to_mean_state(text: Column) -> list[Column]:
    """Return a value's contribution to each of ``MEAN_STATE_COLUMNS``, or all zeros if it is not numeric."""
    number = to_number(text)
    fits_fixed_point = text.rlike(_FIXED_POINT_PATTERN)
    scaled_value = (text.try_cast("decimal(18,9)") * _BILLION).cast("decimal(18,0)")
    return [
        number.isNotNull().cast("bigint").alias("n_numbers"),
        F.when(fits_fixed_point, scaled_value).otherwise(0).alias("billionths"),
        F.coalesce(F.when(~fits_fixed_point, number), F.lit(0.0)).alias("remainder"),
    ]


def finalize_mean() -> Column:
    """Compute the mean from the summed ``MEAN_STATE_COLUMNS``. Return null if there were no numeric values."""
    count = F.col("n_numbers")
    scaled_sum = F.col("billionths")
    scaled_mean = (
        F.call_function("div", scaled_sum, count)
        + (scaled_sum % count).cast("double") / count
    )
    return F.when(count > 0, scaled_mean / _BILLION + F.col("remainder") / count)
