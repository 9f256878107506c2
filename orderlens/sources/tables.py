"""Declared schemas and readers for the raw marketplace exports.

Every table is read with its schema declared up front; a required column that
is missing fails the read instead of being dropped silently. Milestones of
``market_orders`` arrive as text and are parsed later (see
``orderlens.sources.timestamps``) so that unreadable values can be set aside.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MILESTONES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

SCHEMAS: dict[str, T.StructType] = {
    "market_orders": _schema(("order_id", S), ("customer_id", S), ("order_status", S),
                             *[(m, S) for m in MILESTONES]),
    "customers": _schema(("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
                         ("customer_city", S), ("customer_state", S)),
    "order_items": _schema(("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
                           ("shipping_limit_date", TS), ("price", D), ("freight_value", D)),
    "order_payments": _schema(("order_id", S), ("payment_sequential", I), ("payment_type", S),
                              ("payment_installments", I), ("payment_value", D)),
    "order_reviews": _schema(("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
                             ("review_comment_message", S), ("review_creation_date", TS),
                             ("review_answer_timestamp", TS)),
    "products": _schema(("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
                        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
                        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    "sellers": _schema(("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S)),
    "geolocation": _schema(("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
                           ("geolocation_city", S), ("geolocation_state", S)),
    "category_translation": _schema(("product_category_name", S), ("product_category_name_english", S)),
    "score_requests": _schema(("request_id", L), ("received_at", TS), ("body", S)),
}

# Columns a table may lack in some exports; they are added as nulls.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "products": ("product_description_lenght", "product_name_lenght"),
    "order_reviews": ("review_comment_title", "review_creation_date", "review_answer_timestamp"),
}

RAW_TABLES = ("market_orders", "customers", "order_items", "order_payments", "order_reviews",
              "products", "sellers", "geolocation", "category_translation")


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema.

    Parquet files are read as stored and then conformed to the schema (a
    missing required column raises). CSV exports are read with a header,
    quoted multi-line fields and doubled-quote escapes, since review comments
    contain line breaks and quotes.
    """
    schema = SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        df = (spark.read.schema(schema)
              .option("header", True).option("multiLine", True)
              .option("escape", '"').option("quote", '"')
              .csv(path))
        return df
    df = spark.read.parquet(path)
    return conform(df, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast to the declared schema; add optional columns as nulls; fail on missing ones."""
    from pyspark.sql import functions as F

    schema = SCHEMAS[name]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in OPTIONAL_COLUMNS.get(name, ()):
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"table {name} lacks required column {field.name}")
    return df.select(*cols)


def load_tables(spark: SparkSession, data_dir: str, names: tuple[str, ...] = RAW_TABLES,
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """All raw tables of one export as a dict of lazily read DataFrames."""
    return {n: read_table(spark, data_dir, n, fmt) for n in names}
