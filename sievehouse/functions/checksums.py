"""Aggregates that fingerprint a group of rows, whatever their order and however they are partitioned.

Both sum a hash of each row, so repeated rows count and partial sums are formed before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS_PER_SUM = 15
_DIGEST_SUMS = 4


def _decimal_sum(numbers: Column) -> Column:
    return F.sum(numbers.cast("decimal(20,0)"))


def quick_checksum(*columns: Column) -> Column:
    """The row count and a 64-bit hash sum. Hashing skips nulls, so their places are hashed as well."""
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    return F.struct(
        F.count("*").alias("n_rows"), _decimal_sum(row_hash).alias("hash_sum")
    )


def digest_checksum(digest: Column) -> Column:
    """Sums over 240 bits of each row's hexadecimal SHA-256, strong enough to stand in for the rows."""
    starts = range(1, _DIGEST_SUMS * _HEX_DIGITS_PER_SUM, _HEX_DIGITS_PER_SUM)
    return F.array(
        *(
            _decimal_sum(
                F.conv(F.substring(digest, start, _HEX_DIGITS_PER_SUM), 16, 10)
            )
            for start in starts
        )
    )
