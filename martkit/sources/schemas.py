"""Source table schemas, with columns in file order. All columns are nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Marketplace export schemas. Timestamps arrive as strings; "lenght" is misspelled in the source.
RAW_SCHEMAS = {
    "raw_orders": _build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TEXT,
        order_approved_at=TEXT,
        order_delivered_carrier_date=TEXT,
        order_delivered_customer_date=TEXT,
        order_estimated_delivery_date=TEXT,
    ),
    "raw_order_items": _build_schema(
        order_id=TEXT,
        order_item_id=INTEGER,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TEXT,
        price=NUMBER,
        freight_value=NUMBER,
    ),
    "raw_customers": _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "raw_sellers": _build_schema(
        seller_id=TEXT,
        seller_zip_code_prefix=TEXT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "raw_products": _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INTEGER,
        product_description_lenght=INTEGER,
        product_photos_qty=INTEGER,
        product_weight_g=INTEGER,
        product_length_cm=INTEGER,
        product_height_cm=INTEGER,
        product_width_cm=INTEGER,
    ),
    "raw_payments": _build_schema(
        order_id=TEXT,
        payment_sequential=INTEGER,
        payment_type=TEXT,
        payment_installments=INTEGER,
        payment_value=NUMBER,
    ),
    "raw_reviews": _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INTEGER,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TEXT,
        review_answer_timestamp=TEXT,
    ),
    "raw_geolocation": _build_schema(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=NUMBER,
        geolocation_lng=NUMBER,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "raw_category_names": _build_schema(
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
}
RAW_TABLES = tuple(RAW_SCHEMAS)
ORDER_COLUMNS = tuple(RAW_SCHEMAS["raw_orders"].names)

SCHEMAS = {
    **RAW_SCHEMAS,
    "csv_files": _build_schema(
        file_id=INTEGER, load_date=TEXT, table_name=TEXT, content=TEXT
    ),
    "order_changes": _build_schema(
        change_id=INTEGER,
        changed_at=TimestampNTZType(),
        load_date=DateType(),
        **dict.fromkeys(ORDER_COLUMNS, TEXT),
    ),
    "fx_rates": _build_schema(rate_date=DateType(), usd_per_brl=NUMBER),
}

# Aliases for the five order timestamp columns. The first four are lifecycle stages, in sequence.
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_LIFECYCLE_COLUMNS = (PURCHASED_AT, APPROVED_AT, SHIPPED, DELIVERED_AT)
ORDER_TIME_COLUMNS = (*ORDER_LIFECYCLE_COLUMNS, ESTIMATED_DELIVERY_AT)

TIME_COLUMNS = {
    "raw_orders": ORDER_TIME_COLUMNS,
    "raw_order_items": ("shipping_limit_date",),
    "raw_reviews": ("review_creation_date", "review_answer_timestamp"),
}
