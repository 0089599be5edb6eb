"""Input table schemas and schema validation."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from marketloom.errors import SchemaError

DETECTION_LIST_TYPE = "array<struct<class_id: int, label: string, confidence: double, box: array<double>>>"

_TABLE_SCHEMAS = {
    "invoice_lines": """
        invoice string, stock_code string, description string, quantity int, invoice_date timestamp_ntz,
        price double, customer_id bigint, country string""",
    "ledger": """
        id bigint, product string, region string, quantity int, amount double, created_at timestamp_ntz""",
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    "basket_lines": "member_number bigint, basket_date string, item_description string",
    "subscribers": """
        customer_id bigint, source_file string, age int, gender string, tenure int, usage_frequency int,
        support_calls int, payment_delay int, subscription_type string, contract_length string,
        total_spend double, last_interaction int, churn int""",
    "shopper_profiles": """
        shopper_id bigint, income double, age int, total_children int, total_spending double,
        total_purchases int, total_campaigns_accepted int, web_visits_month int""",
    "stores": "store bigint, store_type string, store_size int",
    "dept_weeks": "store bigint, dept bigint, week_date date, weekly_sales double",
    "store_weeks": """
        store bigint, week_date date, temperature double, fuel_price double, markdown1 double,
        markdown2 double, markdown3 double, markdown4 double, markdown5 double, cpi double,
        unemployment double, holiday string""",
    "photo_detections": f"image string, model string, width int, height int, detections {DETECTION_LIST_TYPE}",
    "detector_files": "run_id bigint, file_name string, content string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}


def get_table_schema(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(_TABLE_SCHEMAS[name])


def drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether ``actual`` is the expected type or a compatible one from the same type family."""
    if isinstance(expected, ArrayType):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, expected.elementType
        )
    if isinstance(expected, StructType):
        return (
            isinstance(actual, StructType)
            and actual.names == expected.names
            and all(
                _is_compatible_type(actual[field.name].dataType, field.dataType)
                for field in expected
            )
        )
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, DoubleType):
        return isinstance(actual, NumericType)
    if isinstance(expected, TimestampNTZType):
        return isinstance(actual, (TimestampNTZType, TimestampType))
    return actual == expected


def raise_on_invalid_columns(
    source: str, missing: list[str], mistyped: list[str]
) -> None:
    """Raise a :class:`SchemaError` listing the missing and mistyped columns, if there are any."""
    invalid_columns = {"missing": missing, "mistyped": mistyped}
    errors = [
        f"{reason} columns: {', '.join(names)}"
        for reason, names in invalid_columns.items()
        if names
    ]
    if errors:
        raise SchemaError(f"{source} has {'; '.join(errors)}")


def validate_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise a :class:`SchemaError` if an expected column is missing or has an incompatible type."""
    common_fields = [field for field in expected if field.name in actual.names]
    raise_on_invalid_columns(
        source,
        missing=[name for name in expected.names if name not in actual.names],
        mistyped=[
            field.name
            for field in common_fields
            if not _is_compatible_type(actual[field.name].dataType, field.dataType)
        ],
    )
