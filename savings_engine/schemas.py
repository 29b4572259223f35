"""Declared schemas of the raw tables and of the savings record."""

from __future__ import annotations

from pyspark.sql import types as T

STRING_ARRAY = T.ArrayType(T.StringType())
INT_ARRAY = T.ArrayType(T.IntegerType())
MONEY = T.DecimalType(38, 9)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "offers": _schema(
        ("offer_id", T.LongType()),
        ("offer_source", T.StringType()),
        ("start_datetime", T.TimestampNTZType()),
        ("end_datetime", T.TimestampNTZType()),
        ("time_zone", T.StringType()),
        ("discount_type", T.StringType()),
        ("discount_value", T.DoubleType()),
        ("applicable_channel", STRING_ARRAY),
        ("club_list", INT_ARRAY),
        ("labels", STRING_ARRAY),
    ),
    "member_offers": _schema(
        ("offer_id", T.LongType()),
        ("membership_id", T.LongType()),
    ),
    "offer_items": _schema(
        ("offer_id", T.LongType()),
        ("item_number", T.LongType()),
        ("product_id", T.StringType()),
        ("item_type", T.StringType()),
    ),
    "club_overrides": _schema(
        ("offer_id", T.LongType()),
        ("club_number", T.IntegerType()),
        ("start_datetime", T.TimestampNTZType()),
        ("end_datetime", T.TimestampNTZType()),
    ),
    "retail_actions": _schema(
        ("itemnbr", T.LongType()),
        ("clubnbr", T.LongType()),
        ("retailtype", T.StringType()),
        ("retailamount", T.DecimalType(18, 2)),
        ("effectivedate", T.DateType()),
        ("expirationdate", T.DateType()),
    ),
    "item_products": _schema(
        ("item_nbr", T.LongType()),
        ("prod_id", T.StringType()),
    ),
    "products": _schema(
        ("prod_id", T.StringType()),
        ("prod_status_cd", T.StringType()),
    ),
    "recommendations": _schema(
        ("membership_nbr", T.LongType()),
        ("prod_id", T.StringType()),
    ),
}

# The raw tables, and the member table that some reports read besides.
TABLE_SCHEMAS = RAW_SCHEMAS | {
    "members": _schema(
        ("membership_nbr", T.LongType()),
        ("home_club", T.LongType()),
    ),
}

ITEM_STRUCT = _schema(
    ("itemId", T.LongType()),
    ("productId", T.StringType()),
    ("itemType", T.StringType()),
    ("productItemMappingStatus", T.StringType()),
)

OVERRIDE_STRUCT = _schema(
    ("clubNumber", T.IntegerType()),
    ("clubStartDate", T.StringType()),
    ("clubEndDate", T.StringType()),
)

# The eleven header fields of a savings record.
HEADER_COLUMNS = (
    "savingsId",
    "savingsType",
    "startDate",
    "endDate",
    "timeZone",
    "discountType",
    "basePrice",
    "discountValue",
    "applicableChannels",
    "clubs",
    "eventTag",
)

# The published savings record: the header plus the three nested lists.
SAVINGS_COLUMNS = HEADER_COLUMNS + ("members", "items", "clubOverrides")

SAVINGS_RECORD = _schema(
    ("savingsId", T.StringType()),
    ("savingsType", T.StringType()),
    ("startDate", T.StringType()),
    ("endDate", T.StringType()),
    ("timeZone", T.StringType()),
    ("discountType", T.StringType()),
    ("basePrice", MONEY),
    ("discountValue", MONEY),
    ("applicableChannels", STRING_ARRAY),
    ("clubs", INT_ARRAY),
    ("eventTag", T.IntegerType()),
    ("members", STRING_ARRAY),
    ("items", T.ArrayType(ITEM_STRUCT)),
    ("clubOverrides", T.ArrayType(OVERRIDE_STRUCT)),
)

TAGGED_MEMBER = T.StructType(
    [
        T.StructField("membership_nbr", T.LongType(), True),
        T.StructField("prod_id", T.StringType(), True),
        T.StructField("cid", T.LongType(), True),
    ]
)


def same_types(actual: T.StructType, declared: T.StructType) -> bool:
    """True when both schemas have the same column names and types, in order.

    Nullability is ignored: Parquet readers report every column as nullable.
    """
    if len(actual.fields) != len(declared.fields):
        return False
    return all(
        a.name == d.name and _strip_nullability(a.dataType) == _strip_nullability(d.dataType)
        for a, d in zip(actual.fields, declared.fields)
    )


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(
            _strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True
        )
    return dtype
