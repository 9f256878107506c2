"""Deterministic column expressions.

Reports must give the same figures whatever the partitioning, so money is
summed as DECIMAL(18,2), durations as whole seconds, and rounding is done with
one explicit half-away-from-zero formula on doubles instead of the engine's
own ``round`` (Spark rounds the decimal text of a double, other engines the
binary value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
SECONDS_PER_DAY = 86400.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """sign(x) * floor(|x| * 10^d + 0.5) / 10^d, null in, null out."""
    x = _col(c).cast("double")
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_div(a: Column | str, b: Column | str) -> Column:
    """a / b as double; null when b is zero or either side is null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def money_sum(c: Column | str) -> Column:
    """Exact sum of a two-decimal money column, returned as double."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def money_avg(c: Column | str) -> Column:
    """Mean of a money column from its exact sum; skips nulls like ``avg``."""
    return F.try_divide(money_sum(c), F.count(_col(c)).cast("double"))


def duration_avg(days: Column | str) -> Column:
    """Mean of a fractional-day column computed from whole seconds.

    Day values come from whole-second differences, so rounding back to
    seconds is exact and the sum no longer depends on the order of rows.
    """
    secs = F.round(_col(days) * F.lit(SECONDS_PER_DAY)).cast("bigint")
    return F.try_divide(F.sum(secs).cast("double"), F.count(secs).cast("double")) / F.lit(SECONDS_PER_DAY)


def keyed_hash(seed: int | str, *cols: Column | str) -> Column:
    """md5 hex of 'seed|key...': a repeatable, partition-independent random order."""
    parts = [F.lit(str(seed))] + [_col(c).cast("string") for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def haversine_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str,
                 radius_km: float = 6371.0) -> Column:
    """Great-circle distance in km; null unless all four coordinates are present."""
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lng1, lat2, lng2))
    h = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    h_capped = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(h_capped))


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter, lower-case the rest.

    ``initcap`` only looks at spaces ('a b2b' -> 'A B2b'); this splits the text
    into letter and non-letter runs and capitalises every letter run.
    """
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cap = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 20)))
    return F.array_join(cap, "")
