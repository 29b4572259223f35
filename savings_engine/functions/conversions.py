"""Schema-driven conversions of whole records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from savings_engine.functions.savings import TIMESTAMP_PATTERN, blank_to_null, timestamp_text


def _without_decimals(dtype: T.DataType, inside_array: bool, skip_structs_in_arrays: bool) -> T.DataType:
    if isinstance(dtype, T.DecimalType):
        return T.DoubleType()
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(
            _without_decimals(dtype.elementType, True, skip_structs_in_arrays), dtype.containsNull
        )
    if isinstance(dtype, T.StructType):
        if inside_array and skip_structs_in_arrays:
            return dtype
        return T.StructType(
            [
                T.StructField(f.name, _without_decimals(f.dataType, inside_array, skip_structs_in_arrays), f.nullable)
                for f in dtype.fields
            ]
        )
    return dtype


def decimals_to_double(df: DataFrame, skip_structs_in_arrays: bool = False) -> DataFrame:
    """Cast every decimal field to double: top-level columns, array elements
    and nested struct fields.  With ``skip_structs_in_arrays`` structs that
    are elements of arrays keep their types.

    The target schema is derived from the frame's schema once on the Spark
    driver; the conversion itself is one projection of casts.
    """
    return df.select(
        *[
            F.col(f.name).cast(_without_decimals(f.dataType, False, skip_structs_in_arrays)).alias(f.name)
            for f in df.schema.fields
        ]
    )


def reformat_timestamp_text(text: Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Parse timestamp text and render it in a feed layout; NULL or '' gives ''.

    Malformed text raises under ANSI mode, as a bad timestamp should stop a
    feed rather than publish a blank.
    """
    parsed = F.to_timestamp_ntz(blank_to_null(text))
    return F.coalesce(timestamp_text(parsed, pattern), F.lit(""))
