"""Small helpers on Spark data types."""

from __future__ import annotations

from pyspark.sql import types as T


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
