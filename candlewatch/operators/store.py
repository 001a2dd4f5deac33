"""The stored daily candle table: bulk load, insert, update and upsert.

Rules of the table, one row per ``(symbol, trade_date)``:

* a poll of a day without a row inserts it (open, high, low, close and
  volume from the poll);
* a poll of a stored day overwrites high, low, close and volume - even with
  smaller values - and keeps the stored open; volume is replaced, not summed;
* ``last_polled_at``/``last_seq`` record the last applied poll, and a poll
  not newer than that is ignored, so applying the same polls twice changes
  nothing and arrival order never matters.

Any number of polls is folded at once with one aggregation per symbol-day
(``min_by``/``max_by`` on the poll key, with map-side partial aggregation so
hot symbols do not gather in one task) and one join of two day-level tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewatch.functions.clocks import kst_date, poll_key
from candlewatch.operators.breakouts import DAY, stored_key
from candlewatch.operators.series import broken_rules
from candlewatch.sources.schemas import CANDLE_COLUMNS, STORED_COLUMNS


def day_folds(snapshots: DataFrame) -> DataFrame:
    """Per symbol-day, its ``earliest`` and ``latest`` snapshot by poll time."""
    key = poll_key(F.col("polled_at"), F.col("seq"))
    row = F.struct(*CANDLE_COLUMNS, "polled_at", "seq")
    return snapshots.groupBy(*DAY).agg(F.min_by(row, key).alias("earliest"),
                                       F.max_by(row, key).alias("latest"))


def _fold_key(fold: str) -> Column:
    return poll_key(F.col(f"{fold}.polled_at"), F.col(f"{fold}.seq"))


def merge_folds(folds: DataFrame) -> DataFrame:
    """The folds of a whole poll log from the folds of its parts, in any order."""
    return folds.groupBy(*DAY).agg(F.min_by("earliest", _fold_key("earliest")).alias("earliest"),
                                   F.max_by("latest", _fold_key("latest")).alias("latest"))


def _merge(stored: DataFrame, folds: DataFrame) -> DataFrame:
    marked = stored.select(*STORED_COLUMNS, F.lit(True).alias("_stored"),
                           stored_key(stored).alias("_stored_key"))
    joined = marked.join(folds.select(*DAY, "earliest", "latest"), DAY, "full_outer")
    newer = F.col("latest").isNotNull() & (
        F.col("_stored_key").isNull() | (_fold_key("latest") > F.col("_stored_key")))
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    action = (F.when(~is_stored, F.lit("insert"))
              .when(newer, F.lit("update"))
              .otherwise(F.lit("keep")))

    def pick(col: str, source: str | None = None) -> Column:
        return F.when(F.col("_action") == "keep", F.col(col)).otherwise(
            F.col(f"latest.{source or col}")).alias(col)

    return joined.withColumn("_action", action).select(
        *DAY,
        F.when(F.col("_action") == "insert", F.col("earliest.open_price"))
        .otherwise(F.col("open_price")).alias("open_price"),
        *[pick(c) for c in CANDLE_COLUMNS[1:]],
        pick("last_polled_at", "polled_at"), pick("last_seq", "seq"),
        F.col("_action").alias("action"),
    )


def upsert_folds(stored: DataFrame, folds: DataFrame) -> DataFrame:
    """The whole table after applying every snapshot that the folds stand for."""
    return _merge(stored, folds).drop("action")


def upsert_candles(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The whole table after applying every snapshot."""
    return upsert_folds(stored, day_folds(snapshots))


def insert_new_days(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rows for the days that the table does not have, as their first snapshot gives them."""
    new = day_folds(snapshots).join(stored.select(*DAY), DAY, "left_anti")
    return new.select(*DAY, *[f"earliest.{c}" for c in CANDLE_COLUMNS],
                      F.col("earliest.polled_at").alias("last_polled_at"),
                      F.col("earliest.seq").alias("last_seq"))


def update_stored_days(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Only the stored rows that newer snapshots overwrite (open kept)."""
    return _merge(stored, day_folds(snapshots)).where(F.col("action") == "update").drop("action")


def candles_as_of(stored: DataFrame, snapshots: DataFrame, cutoff) -> DataFrame:
    """The table as it stood at ``cutoff``: only polls made by then applied."""
    return upsert_candles(stored, snapshots.where(F.col("polled_at") <= F.lit(cutoff)))


def history_rows(history: DataFrame) -> DataFrame:
    """Fetched history candles as stored rows (no poll applied yet)."""
    return history.select(
        *DAY, *CANDLE_COLUMNS,
        F.lit(None).cast("timestamp").alias("last_polled_at"),
        F.lit(None).cast("bigint").alias("last_seq"),
    )


def enforce_stored_rules(rows: DataFrame) -> DataFrame:
    """Non-null candle columns and one row per symbol-day."""
    cond = F.col("symbol").isNotNull() & F.col("trade_date").isNotNull()
    for col in CANDLE_COLUMNS:
        cond = cond & F.col(col).isNotNull()
    return rows.where(cond).dropDuplicates(DAY)


def is_broken() -> Column:
    """Whether a candle breaks a price rule or holds a number that isn't finite."""
    odd = [F.isnan(c) | (F.abs(F.col(c)) == float("inf")) for c in CANDLE_COLUMNS]
    return (F.size(broken_rules()) > 0) | F.array_contains(F.array(*odd), True)


def repair_candles(stored: DataFrame, history: DataFrame, fetches: DataFrame) -> DataFrame:
    """The stored table with broken candles replaced and missed days added from re-fetched
    history, and the ``action`` taken on each row.

    ``history`` has the candles that each fetch delivers, ``fetches`` the ``started_at`` of
    each. Only sound candles of days that had ended count, from the latest fetch that has
    one. Sound stored candles stay, even where the history differs; broken ones without a
    replacement are ``unrepaired``. Symbols without stored rows get nothing.
    """
    row = F.struct(*CANDLE_COLUMNS)
    found = (history.join(fetches.select("fetch_id", "started_at"), "fetch_id")
             .where((F.col("trade_date") < kst_date(F.col("started_at"))) & ~is_broken())
             .join(stored.select("symbol").distinct(), "symbol", "left_semi")
             .groupBy(*DAY).agg(F.max_by(row, F.struct("started_at", "fetch_id")).alias("_found")))
    kept = stored.select(*DAY, row.alias("_stored"), "last_polled_at", "last_seq", is_broken().alias("_broken"))
    action = (F.when(F.col("_stored").isNull(), "added").when(~F.col("_broken"), "kept")
              .when(F.col("_found").isNull(), "unrepaired").otherwise("replaced"))
    taken = F.when(F.col("action").isin("added", "replaced"), F.col("_found")).otherwise(F.col("_stored"))
    return (kept.join(found, DAY, "full_outer").withColumn("action", action).withColumn("_row", taken)
            .select(*DAY, "_row.*", "last_polled_at", "last_seq", "action"))
