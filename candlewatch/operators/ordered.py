"""Skew-safe running lookups over ordered logs.

Breakout detection, as-of lookups and landing checks need, for each row, a
value from the rows before (or after) it in its group, e.g. the previous poll
of the same symbol-day. A plain window ``PARTITION BY group`` puts a whole
group into one task, and one hot symbol can hold a large share of all polls.

Here each group is split into ordered buckets (by default ten minutes of
poll time). A window over ``(group, bucket)`` answers inside the bucket; the rows
of earlier (or later) buckets are summarised as one row per group and bucket,
combined across buckets with a window over that small summary, and joined
back on the same ``(group, bucket)`` keys, so the large side is shuffled once.

Groups that cannot grow large need no buckets: a symbol-day has only as many polls
as fit into a day. A plain window then keeps each group in one place, where
joins and aggregations over the same keys find it without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 600


def time_bucket(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """An order-preserving coarse bucket of an instant."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def _combine(kind: str, col: str, order_key: Column | None = None) -> Column:
    if kind == "last":
        return F.max_by(col, F.when(F.col(col).isNotNull(), order_key))
    if kind == "min":
        return F.min(col)
    if kind == "max":
        return F.max(col)
    raise ValueError(f"unknown combination {kind!r}")


def _window_agg(kind: str, col: str, window) -> Column:
    if kind == "last":
        return F.last(col, ignorenulls=True).over(window)
    if kind == "min":
        return F.min(col).over(window)
    return F.max(col).over(window)


def running_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column,
                  bucket: Column | None, name: str, kind: str = "last", after: bool = False
                  ) -> DataFrame:
    """Add column ``name`` computed over the rows strictly before each row of
    its group (or strictly after it when ``after``), in ``order``.

    ``kind`` is ``last`` (nearest non-null ``value``; with ``after`` use
    ``min``/``max`` only), ``min`` or ``max``. ``order`` must be a total order
    except between exact copies, and ``bucket`` must not decrease along it. Without a ``bucket``,
    each group is one window.
    """
    if after and kind == "last":
        raise ValueError("'last' looks backwards only")
    group = list(group)
    order_cols = [F.col(c) for c in order]
    if after:
        frame = (1, Window.unboundedFollowing)
    else:
        frame = (Window.unboundedPreceding, -1)
    if bucket is None:
        whole = Window.partitionBy(*group).orderBy(*order_cols).rowsBetween(*frame)
        return (df.withColumn("_value", value)
                .withColumn(name, _window_agg(kind, "_value", whole)).drop("_value"))

    keys = [*group, "_bucket"]
    rows = df.withColumn("_bucket", bucket).withColumn("_value", value)
    within = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(*frame)
    rows = rows.withColumn("_in_bucket", _window_agg(kind, "_value", within))

    # The bucket summary is read from the window output (each row's value
    # combined with what the window carried to it), so both uses of the
    # window output share one exchange and the input is computed once.
    if kind == "last":
        upto = F.coalesce("_value", "_in_bucket")
    elif kind == "min":
        upto = F.least("_value", "_in_bucket")
    else:
        upto = F.greatest("_value", "_in_bucket")
    summary = rows.withColumn("_upto", upto).groupBy(*keys).agg(
        _combine(kind, "_upto", F.struct(*order_cols)).alias("_bucket_value"))
    across = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(*frame)
    carry = (summary
             .withColumn("_carry", _window_agg(kind, "_bucket_value", across))
             .where(F.col("_carry").isNotNull())
             .select(*keys, "_carry"))

    joined = rows.join(carry, keys, "left")
    if kind == "last":
        combined = F.coalesce("_in_bucket", "_carry")
    elif kind == "min":
        combined = F.least("_in_bucket", "_carry")
    else:
        combined = F.greatest("_in_bucket", "_carry")
    return (joined.withColumn(name, combined)
            .drop("_bucket", "_value", "_in_bucket", "_carry"))


def previous_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column,
                   bucket: Column | None, name: str) -> DataFrame:
    """``value`` of the nearest strictly earlier row of the group with a
    non-null ``value`` (null when there is none)."""
    return running_value(df, group, order, value, bucket, name, kind="last")
