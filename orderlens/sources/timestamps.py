"""Parsing of the order milestone texts.

A milestone is kept only when it is exactly ``YYYY-MM-DD HH:MM:SS`` or
``YYYY-MM-DD`` (midnight) and names a real calendar instant; everything else
(empty text, ``N/A``, ``0000-00-00 00:00:00``, February 30, ``31/12/2023 18:00``)
becomes null and is reported in a quarantine table. Values carry no zone and
are parsed to TIMESTAMP_NTZ, so the wall clock is never shifted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import MILESTONES

MILESTONE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_milestone(c: Column | str) -> Column:
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(MILESTONE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_timestamps(df: DataFrame, cols: tuple[str, ...] = MILESTONES) -> DataFrame:
    """Replace each named text column by its parsed TIMESTAMP_NTZ; absent names are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_milestone(c) for c in present})


def milestone_quarantine(df: DataFrame, key: str = "order_id",
                         cols: tuple[str, ...] = MILESTONES) -> DataFrame:
    """(key, column, raw_text) for every non-null milestone text that failed to parse."""
    present = [c for c in cols if c in df.columns]
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_text"), parse_milestone(c).alias("parsed"))
        for c in present
    ])
    return (df.select(key, F.explode(entries).alias("e"))
            .where(F.col("e.raw_text").isNotNull() & F.col("e.parsed").isNull())
            .select(key, F.col("e.column").alias("column"), F.col("e.raw_text").alias("raw_text")))
