"""Schemas of the raw inputs and of the lakehouse tables that jobs read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate the base schemas and append the keyword arguments as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


SALES_LINE = build_schema(
    outlet_id=TEXT,
    year=INT,
    month=INT,
    distributor_id=TEXT,
    sku_id=TEXT,
    volume_liters=DOUBLE,
    total_bill_value=DOUBLE,
)
LINE_COLUMNS = tuple(SALES_LINE.names)

TRANSACTIONS = build_schema(SALES_LINE, received_at=TIMESTAMP)
OUTLET_MASTER = build_schema(
    outlet_id=TEXT, outlet_size=TEXT, cooler_count=TEXT, outlet_type=TEXT
)
COORDINATES = build_schema(outlet_id=TEXT, latitude=DOUBLE, longitude=DOUBLE)
SEASONALITY = build_schema(
    distributor_id=TEXT, year=INT, month=INT, seasonality_index=TEXT
)
HOLIDAYS = build_schema(holiday_date=TEXT, holiday_name=TEXT, holiday_type=TEXT)
CORRECTIONS = build_schema(
    build_schema(correction_id=LONG), OUTLET_MASTER, corrected_at=TIMESTAMP
)
POIS = build_schema(
    poi_id=LONG, latitude=DOUBLE, longitude=DOUBLE, tags=MapType(TEXT, TEXT)
)

# Columns added at ingestion, which may therefore be missing from input files.
OPTIONAL_COLUMNS = ("received_at",)

RAW = {
    "transactions": TRANSACTIONS,
    "outlet_master": OUTLET_MASTER,
    "coordinates": COORDINATES,
    "seasonality": SEASONALITY,
    "holidays": HOLIDAYS,
    "corrections": CORRECTIONS,
    "pois": POIS,
}

SILVER = {
    "transactions": SALES_LINE,
    "outlet_master": build_schema(
        outlet_id=TEXT, outlet_size=TEXT, cooler_count=INT, outlet_type=TEXT
    ),
    "coordinates": COORDINATES,
    "seasonality": build_schema(SEASONALITY, seasonality_score=DOUBLE),
    "holidays": build_schema(year=INT, month=INT, holiday_count=LONG),
    "monthly_orders": build_schema(outlet_id=TEXT, year=INT, month=INT, copies=LONG),
}

_REJECT_METADATA = build_schema(reject_reason=TEXT, source_dataset=TEXT)
REJECTED = {
    "transactions": build_schema(SALES_LINE, _REJECT_METADATA),
    "outlet_master": build_schema(OUTLET_MASTER, _REJECT_METADATA),
    "coordinates": build_schema(COORDINATES, _REJECT_METADATA),
    "seasonality": build_schema(SEASONALITY, _REJECT_METADATA),
    "corrections": build_schema(CORRECTIONS, _REJECT_METADATA),
    "high_frequency": build_schema(
        outlet_id=TEXT, year=INT, month=INT, sku_id=TEXT, order_count=LONG
    ),
}

PREDICTIONS = build_schema(row_id=LONG, outlet_id=TEXT, maximum_monthly_liters=DOUBLE)
