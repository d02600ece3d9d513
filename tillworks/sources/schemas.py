"""Declared schemas for the eight source tables."""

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


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "transaction_lines": _build_schema(
        household_id=LongType(),
        store_id=LongType(),
        basket_id=LongType(),
        product_id=LongType(),
        quantity=LongType(),
        sales_value=DoubleType(),
        retail_disc=DoubleType(),
        coupon_disc=DoubleType(),
        coupon_match_disc=DoubleType(),
        week=LongType(),
        transaction_timestamp=TimestampNTZType(),
    ),
    "products": _build_schema(
        product_id=LongType(),
        manufacturer_id=LongType(),
        department=StringType(),
        brand=StringType(),
        product_category=StringType(),
        product_type=StringType(),
        package_size=StringType(),
    ),
    "demographics": _build_schema(
        household_id=LongType(),
        age=StringType(),
        income=StringType(),
        home_ownership=StringType(),
        marital_status=StringType(),
        household_size=StringType(),
        household_comp=StringType(),
        kids_count=StringType(),
    ),
    "campaigns": _build_schema(campaign_id=LongType(), household_id=LongType()),
    "campaign_descriptions": _build_schema(
        campaign_id=LongType(),
        campaign_type=StringType(),
        start_date=DateType(),
        end_date=DateType(),
    ),
    "coupons": _build_schema(
        coupon_upc=LongType(), product_id=LongType(), campaign_id=LongType()
    ),
    "coupon_redemptions": _build_schema(
        household_id=LongType(),
        coupon_upc=LongType(),
        campaign_id=LongType(),
        redemption_date=DateType(),
    ),
    "promotions": _build_schema(
        product_id=LongType(),
        store_id=LongType(),
        display_location=StringType(),
        mailer_location=StringType(),
        week=LongType(),
    ),
}

# Input tables for the churn analysis.
CHURN_TABLES = (
    "transaction_lines",
    "demographics",
    "products",
    "campaigns",
    "campaign_descriptions",
    "promotions",
)

DISCOUNT_COLUMNS = ("retail_disc", "coupon_disc", "coupon_match_disc")
MONEY_COLUMNS = ("sales_value", *DISCOUNT_COLUMNS)
PRODUCT_ATTRIBUTES = tuple(SCHEMAS["products"].names[1:])
DEMOGRAPHIC_ANSWERS = tuple(SCHEMAS["demographics"].names[1:])
