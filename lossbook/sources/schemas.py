"""Source table schemas. All fields are nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CLAIMS = _build_schema(
    claim_id=LongType(),
    customer_id=LongType(),
    claim_date=TimestampNTZType(),
    claim_type=StringType(),
    claim_amount=DoubleType(),
    status=StringType(),
    country=StringType(),
)

CUSTOMERS = _build_schema(
    customer_id=LongType(),
    name=StringType(),
    country=StringType(),
    registration_date=DateType(),
    tier=StringType(),
    lifetime_value=DoubleType(),
)

PRODUCTS = _build_schema(
    product_code=StringType(),
    product_name=StringType(),
    avg_premium=LongType(),
    commission_rate=LongType(),
    risk_category=StringType(),
    effective_date=StringType(),
    end_date=StringType(),
    version=LongType(),
    is_current=BooleanType(),
)

# A change feed message holds the full updated record, plus an update ID and a timestamp.
_MESSAGE_METADATA = _build_schema(update_id=LongType(), updated_at=TimestampNTZType())
CLAIM_UPDATES = StructType(_MESSAGE_METADATA.fields + CLAIMS.fields)
CUSTOMER_UPDATES = StructType(_MESSAGE_METADATA.fields + CUSTOMERS.fields)

# Updates to a record are applied in this order, regardless of arrival order.
MESSAGE_ORDER = ("updated_at", "update_id")
