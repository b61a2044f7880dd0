"""Table schemas for the lake. All columns are nullable and no key constraints are enforced."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct(**column_types: DataType) -> StructType:
    """Build a schema from column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def merge_schemas(schema: StructType, *other_schemas: StructType) -> StructType:
    """Return `schema` extended with new columns from `other_schemas`. Raise TypeError on conflicting column types."""
    column_types = {field.name: field.dataType for field in schema}
    for field in (field for other_schema in other_schemas for field in other_schema):
        existing_type = column_types.setdefault(field.name, field.dataType)
        if existing_type != field.dataType:
            raise TypeError(
                f"column {field.name} is {existing_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    return struct(**column_types)


PRICE_COLUMNS = ("open", "high", "low", "close")
NUMERIC_COLUMNS = (*PRICE_COLUMNS, "volume")

# Sum of percentage price moves per symbol-day. Positive values mean the price fell.
MOVE_COLUMN = "delta_total_percents"
SYMBOL_KEY = ("name",)
SYMBOL_DAY_KEY = ("name", "timestamp")

BRONZE_SCHEMA = struct(
    date=DateType(), **dict.fromkeys(NUMERIC_COLUMNS, FloatType()), name=StringType()
)
SILVER_SCHEMA = struct(
    date=DateType(), **dict.fromkeys(NUMERIC_COLUMNS, DoubleType()), name=StringType()
)
GOLD_SCHEMA = struct(
    name=StringType(),
    timestamp=TimestampType(),
    max_range=DoubleType(),
    volume_sum=DoubleType(),
    delta_total_percents=DoubleType(),
)
CORRECTIONS_SCHEMA = struct(**dict.fromkeys(GOLD_SCHEMA.names, StringType()))

# ID of the load that delivered the row. IDs increase with each load.
DELIVERY_SCHEMA = struct(delivery=IntegerType())

# Start time of the micro-batch in which the repair stream wrote a silver bar.
LOAD_TIME_SCHEMA = struct(loaded_at=TimestampType())

# Versioned table metadata for each added or removed row, and for each commit.
CHANGE_SCHEMA = struct(version=LongType(), change_type=StringType())
COMMIT_SCHEMA = struct(
    version=LongType(),
    committed_at=TimestampType(),
    operation=StringType(),
    parameters=StringType(),
    batch_id=LongType(),
)
