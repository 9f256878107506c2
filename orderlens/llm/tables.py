"""Stored intermediate tables and joins that withstand very large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import scratch_path

#: A group is large if it holds more than this share of all rows, so at most 1,000 groups are.
LARGE_SHARE = 1000

#: Bits of the filter that sorts out rows before a join; as bitmaps of 4 KB they take 8 MB at most.
FILTER_BITS = 1 << 26


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and return a scan of it.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, table: DataFrame, name: str) -> None:
    """Delete a table that ``stored`` wrote in this run under ``name``, once nothing reads it any more."""
    files = table.inputFiles()
    if files:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
        if folder.getName().startswith(f"{name}-"):
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def same(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    """Equality of the key columns in which null equals null."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(right[key])
    return condition


def attach_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """Join each row to the one row of ``groups`` with its keys; keys are never null.

    ``size`` counts a group's rows and ``total`` all rows. At most 1,000 groups can
    hold more than a thousandth of the rows each; these are broadcast, so a group
    with a third of all rows is joined where its rows lie. Only the others are shuffled.
    """
    large = groups.filter(F.col(size) * LARGE_SHARE > total)
    small = groups.filter(F.col(size) * LARGE_SHARE <= total)
    return (rows.join(F.broadcast(large), keys)
            .unionByName(rows.join(F.broadcast(large.select(*keys)), keys, "left_anti").join(small, keys)))


def likely_members(spark: SparkSession, rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in ``members``, and a few others; for use before a join that would shuffle all rows.

    Each key of ``members`` sets one bit of a filter of fixed size, which is broadcast.
    The more keys there are, the more other rows pass: 1 % for 700,000 keys, most for 100 million.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    set_bits = members.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    bitmaps = stored(spark, set_bits.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")),
                     "key-filter")
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(bitmaps["bits"], (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    return rows.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(place) == bitmaps["bucket"]) & is_set, "left_semi")


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, one for each id, and all rows without an id."""
    kept = docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter(docs["doc_id"].isNull()))
