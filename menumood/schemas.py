"""Schemas of the tables that the library reads and writes."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

SALE_FIELDS = {
    "date": "string",
    "restaurant_id": "bigint",
    "restaurant_type": "string",
    "menu_item_name": "string",
    "meal_type": "string",
    "weather_condition": "string",
    "has_promotion": "bigint",
    "actual_selling_price": "decimal(18,4)",
    "quantity_sold": "bigint",
}
POST_FIELDS = {"date": "string", "post_text": "string"}
ENRICHED_FIELDS = {
    **SALE_FIELDS,
    "date": "date",
    "received_at": "timestamp_ntz",
    "sales": "decimal(38,4)",
    "sentiment": "double",
    "num_posts": "bigint",
}

TABLE_SCHEMAS = {
    "menu_sales": {**SALE_FIELDS, "received_at": "timestamp_ntz"},
    "social_posts": {**POST_FIELDS, "received_at": "timestamp_ntz"},
    "sales_csv_files": {"file_name": "string", "content": "string"},
    "post_csv_files": {"file_name": "string", "content": "string"},
    "rated_posts": {"post_id": "bigint", "post_text": "string", "rating": "int"},
    "sentiment_lexicon": {"term": "string", "kind": "string", "weight": "double"},
    "dashboard_filters": {
        "filter_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "restaurant_id": "bigint",
        "restaurant_type": "string",
        "meal_type": "string",
        "has_promotion": "bigint",
    },
}

# Flag columns, which text files may encode as True and False.
FLAG_COLUMNS = ("has_promotion",)
# Units and revenue, the two measures used throughout the analyses.
MEASURES = ("quantity_sold", "sales")
# Categorical dimensions used to compare revenue.
FACTORS = ("meal_type", "restaurant_type", "has_promotion", "weather_condition")
# The subset of FACTORS that vary within a single restaurant.
RESTAURANT_FACTORS = ("meal_type", "has_promotion", "weather_condition")


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail fast with ``MissingColumnsError`` if ``df`` lacks any ``required`` column."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")
