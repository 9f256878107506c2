"""Storing and reading the master table.

The master table is written as Parquet, a new version for each build, and read back with its
declared types, so reports, features and models read a columnar, pruned scan
instead of re-running the nine-table join.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.session import work_dir

MASTER_SCHEMA = T.StructType([
    T.StructField(n, t, True) for n, t in [
        ("order_id", T.StringType()), ("customer_id", T.StringType()), ("order_status", T.StringType()),
        ("order_purchase_timestamp", T.TimestampNTZType()), ("order_approved_at", T.TimestampNTZType()),
        ("order_delivered_carrier_date", T.TimestampNTZType()),
        ("order_delivered_customer_date", T.TimestampNTZType()),
        ("order_estimated_delivery_date", T.TimestampNTZType()),
        ("customer_unique_id", T.StringType()), ("customer_zip_code_prefix", T.IntegerType()),
        ("customer_city", T.StringType()), ("customer_state", T.StringType()),
        ("order_item_count", T.IntegerType()), ("total_price", T.DoubleType()), ("total_freight", T.DoubleType()),
        ("avg_item_price", T.DoubleType()), ("product_id", T.StringType()), ("seller_id", T.StringType()),
        ("freight_ratio", T.DoubleType()), ("total_payment_value", T.DoubleType()),
        ("payment_installments", T.IntegerType()), ("payment_type", T.StringType()),
        ("payment_methods_count", T.IntegerType()), ("review_score", T.IntegerType()),
        ("review_comment_message", T.StringType()), ("product_weight_g", T.DoubleType()),
        ("product_length_cm", T.DoubleType()), ("product_height_cm", T.DoubleType()),
        ("product_width_cm", T.DoubleType()), ("product_photos_qty", T.DoubleType()),
        ("product_description_length", T.DoubleType()), ("product_name_lenght", T.DoubleType()),
        ("product_category", T.StringType()), ("seller_zip_code_prefix", T.IntegerType()),
        ("seller_city", T.StringType()), ("seller_state", T.StringType()), ("customer_lat", T.DoubleType()),
        ("customer_lng", T.DoubleType()), ("seller_lat", T.DoubleType()), ("seller_lng", T.DoubleType()),
        ("delivery_time_days", T.DoubleType()), ("estimated_delivery_days", T.DoubleType()),
        ("delivery_delta_days", T.DoubleType()), ("is_late", T.IntegerType()),
        ("seller_customer_distance_km", T.DoubleType()), ("same_state", T.IntegerType()),
    ]
])


def write_master(m: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a master table to a new folder; one that exists is never replaced."""
    if fmt == "csv":
        m.write.option("header", True).option("escape", '"').csv(path)
    else:
        m.write.parquet(path)


def read_master(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read a stored master table back with the declared types, from one folder or several."""
    if fmt == "csv":
        return (spark.read.schema(MASTER_SCHEMA).option("header", True).option("escape", '"')
                .option("multiLine", True).csv(path))
    return spark.read.schema(MASTER_SCHEMA).parquet(*([path] if isinstance(path, str) else path))


def export_fingerprint(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """A key for one export: its folder and each input's size, number of files and modification time.

    These come from the file system that Spark reads the folder with, so that changes of remote exports count too.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(data_dir)
    system = folder.getFileSystem(conf)
    h = hashlib.sha1(system.makeQualified(folder).toString().encode())
    for n in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{n}.parquet")
        if system.exists(path):
            held = system.getContentSummary(path)
            h.update(f"{n}:{held.getLength()}:{held.getFileCount()}:{system.getFileStatus(path).getModificationTime()}".encode())
        else:
            h.update(f"{n}:absent".encode())
    return h.hexdigest()[:16]


def stored_table_path(spark: SparkSession, kind: str, data_dir: str, names: tuple[str, ...]) -> str:
    return os.path.join(work_dir(spark), f"{kind}-{export_fingerprint(spark, data_dir, names)}")


def add_version(spark: SparkSession, m: DataFrame, root: str) -> str:
    """Write a table to a new folder below ``root``, then enter it in the list of versions.

    A report that reads an earlier version goes on undisturbed, and none meets a half-written one.
    """
    path = f"{root}/{uuid.uuid4().hex}"
    write_master(m, path)
    entry = (datetime.now(timezone.utc).isoformat(), path)
    spark.createDataFrame([entry], "saved_at string, path string").coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return path


def last_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the last version below ``root``, or None."""
    if not exists(spark, f"{root}/versions"):
        return None
    last = spark.read.schema("saved_at string, path string").parquet(f"{root}/versions").orderBy("saved_at", ascending=False).first()
    return last and last["path"]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can reach."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)

