"""Series work on the stored candle table: trailing ranges, period extremes,
moving averages, chart series and table checks.

Conventions:

* "N days" is a calendar range: ``trade_date >= as_of - N`` with no upper
  bound (later rows count too). It is not a row count, and gaps stay gaps.
* A period extreme equal to 0 is reported as missing, so one zero low blanks
  the whole period low.
* Moving averages count rows, ignore date gaps and are null until the window
  is full.

Per-symbol windows here hold one row per stored day, so a group is bounded by
the length of a symbol's history, never by poll volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewatch.functions import labels as L
from candlewatch.sources.schemas import CANDLE_COLUMNS, HORIZONS

MA_WINDOWS = (5, 20, 60, 120)
CHART_DAYS = 365
CHART_ROWS = 120
TICKS = 5
# Moving averages sum exactly in decimal, then divide once in double, so the
# result does not depend on the order values are added in.
MA_DECIMAL = "decimal(38,18)"

def by_day() -> Window:
    """Each symbol's stored rows, oldest first."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def in_range(as_of, days: int) -> Column:
    """Rows inside the trailing ``days`` calendar range (no upper bound)."""
    return F.col("trade_date") >= F.date_sub(as_of_col(as_of), days)


def as_of_col(as_of) -> Column:
    return as_date(as_of)


def period_extremes(stored: DataFrame, as_of, horizons=HORIZONS) -> DataFrame:
    """Per symbol, the highest high and lowest low of each trailing range:
    columns ``high_N`` and ``low_N``; null when the range is empty or the
    extreme is 0. One pass over the table with conditional aggregates."""
    aggs = []
    for n in horizons:
        cond = in_range(as_of, n)
        aggs.append(F.nullif(F.max(F.when(cond, F.col("high_price"))), F.lit(0.0)).alias(f"high_{n}"))
        aggs.append(F.nullif(F.min(F.when(cond, F.col("low_price"))), F.lit(0.0)).alias(f"low_{n}"))
    return stored.groupBy("symbol").agg(*aggs)


def _per_horizon(extremes: DataFrame, prefix: str, name: str, horizons=HORIZONS) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(n).alias("days"), F.col(f"{prefix}_{n}").alias(name))
                     for n in horizons])
    return extremes.select("symbol", F.inline(rows))


def period_high(stored: DataFrame, as_of, horizons=HORIZONS) -> DataFrame:
    """One row per (symbol, days): the highest stored high of the range."""
    return _per_horizon(period_extremes(stored, as_of, horizons), "high", "period_high", horizons)


def period_low(stored: DataFrame, as_of, horizons=HORIZONS) -> DataFrame:
    """One row per (symbol, days): the lowest stored low of the range."""
    return _per_horizon(period_extremes(stored, as_of, horizons), "low", "period_low", horizons)


def with_moving_averages(rows: DataFrame, window=None, windows=MA_WINDOWS,
                         col: str = "close_price") -> DataFrame:
    """Add ``ma<n>``: mean of ``col`` over the row and the ``n - 1`` rows
    before it; null while fewer than ``n`` rows exist.

    The window sum is taken exactly in decimal as the difference of two
    running sums (running frames are incremental, so this is linear in the
    rows instead of re-adding ``n`` rows per output row), then divided once
    in double.
    """
    window = window or by_day()
    running = window.rowsBetween(Window.unboundedPreceding, 0)
    staged = rows.select("*",
                         F.sum(F.col(col).cast(MA_DECIMAL)).over(running).alias("_cum"),
                         F.row_number().over(window).alias("_rn"))
    averages = []
    for n in windows:
        earlier = F.coalesce(F.lag("_cum", n).over(window), F.lit(0).cast(MA_DECIMAL))
        total = (F.col("_cum") - earlier).cast("double")
        averages.append(F.when(F.col("_rn") >= n, total / F.lit(float(n))).alias(f"ma{n}"))
    return staged.select("*", *averages).drop("_cum", "_rn")


def moving_averages(stored: DataFrame) -> DataFrame:
    return with_moving_averages(stored).select("symbol", "trade_date", "close_price",
                                               *[f"ma{n}" for n in MA_WINDOWS])


def chronological_candles(stored: DataFrame) -> DataFrame:
    """Each stored row with its 0-based position, oldest first, and the
    symbol's row count, so order survives as a column."""
    whole = Window.partitionBy("symbol")
    return stored.select(
        "symbol", "trade_date", *CANDLE_COLUMNS,
        (F.row_number().over(by_day()) - 1).cast("int").alias("position"),
        F.count(F.lit(1)).over(whole).cast("int").alias("rows"))


def newest_rows(rows: DataFrame, n: int, group: list[str] | None = None) -> DataFrame:
    """The ``n`` rows with the latest trade_date per group, with ``position``
    0-based among them (oldest 0) and ``kept`` = how many were kept."""
    group = group or ["symbol"]
    newest = Window.partitionBy(*group).orderBy(F.col("trade_date").desc())
    whole = Window.partitionBy(*group)
    ranked = rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= n)
    return (ranked.withColumn("kept", F.count(F.lit(1)).over(whole).cast("int"))
            .withColumn("position", (F.col("kept") - F.col("_rank")).cast("int"))
            .drop("_rank"))


def last_n_candles(stored: DataFrame, n: int = CHART_ROWS) -> DataFrame:
    return newest_rows(stored.select("symbol", "trade_date", *CANDLE_COLUMNS), n).drop("kept")


def tick_positions(kept: Column, ticks: int = TICKS) -> Column:
    """Array of the evenly spaced positions ``floor(k * (m - 1) / (ticks - 1))``."""
    return F.transform(F.sequence(F.lit(0), F.lit(ticks - 1)),
                       lambda k: F.floor(k * (kept - 1) / F.lit(ticks - 1)).cast("int"))


def evenly_spaced_dates(stored: DataFrame, n: int = CHART_ROWS, ticks: int = TICKS) -> DataFrame:
    """Five axis ticks per symbol over its newest ``n`` rows; positions repeat
    when the series is short. Each row emits the ticks that land on it, so no
    join is needed."""
    series = newest_rows(stored.select("symbol", "trade_date"), n)
    hits = F.filter(F.sequence(F.lit(0), F.lit(ticks - 1)),
                    lambda k: F.floor(k * (F.col("kept") - 1) / F.lit(ticks - 1))
                    == F.col("position"))
    return (series.select("symbol", F.explode(hits).alias("tick"), "position", "trade_date")
            .select("symbol", F.col("tick").cast("int").alias("tick"), "position", "trade_date",
                    L.date_label(F.col("trade_date")).alias("date_label")))


def chart_frame(rows: DataFrame, group: list[str], as_of: Column | None = None,
                days: int = CHART_DAYS, n: int = CHART_ROWS) -> DataFrame:
    """The chart series of each group: rows of the trailing ``days`` range,
    moving averages over those rows only, then the newest ``n`` rows with
    position, direction, labels and tick marks.

    ``as_of`` may be a column of ``rows`` (one as-of per group) or a date.
    One ordered window per group serves the averages and the cut to the
    newest rows (rank counted from the oldest, against the group's size).
    """
    if as_of is not None:
        rows = rows.where(F.col("trade_date") >= F.date_sub(as_of, days))
    by_day_in_group = Window.partitionBy(*group).orderBy("trade_date")
    whole = Window.partitionBy(*group)
    series = (with_moving_averages(rows, by_day_in_group)
              .withColumn("_rn", F.row_number().over(by_day_in_group))
              .withColumn("_total", F.count(F.lit(1)).over(whole)))
    kept = (series.where(F.col("_rn") > F.col("_total") - n)
            .withColumn("kept", F.least(F.col("_total"), F.lit(n)).cast("int"))
            .withColumn("position", (F.col("_rn") - F.col("_total") + F.col("kept") - 1)
                        .cast("int"))
            .drop("_rn", "_total"))
    return kept.select(
        "*",
        L.direction(F.col("open_price"), F.col("close_price")).alias("direction"),
        L.date_label(F.col("trade_date")).alias("date_label"),
        L.compact_label(F.col("close_price")).alias("close_label"),
        F.array_contains(tick_positions(F.col("kept")), F.col("position")).alias("is_tick"),
    ).drop("kept")


CHART_COLUMNS = ["symbol", "trade_date", *CANDLE_COLUMNS, "ma5", "ma20", "ma60", "ma120",
                 "position", "direction", "date_label", "close_label", "is_tick"]


def chart_series(stored: DataFrame, as_of) -> DataFrame:
    """Chart-ready series per symbol as of a date."""
    return chart_frame(stored, ["symbol"], as_of_col(as_of)).select(*CHART_COLUMNS)


def history_depth(stored: DataFrame, as_of, horizons=(*HORIZONS, CHART_DAYS)) -> DataFrame:
    """Per symbol, stored rows in each trailing range, the rows a chart shows
    and whether the longest moving average can be drawn."""
    counts = [F.count(F.when(in_range(as_of, n), 1)).alias(f"rows_{n}") for n in horizons]
    depth = stored.groupBy("symbol").agg(*counts)
    return depth.select(
        "symbol", *[f"rows_{n}" for n in horizons],
        F.least(F.col(f"rows_{CHART_DAYS}"), F.lit(CHART_ROWS)).cast("bigint").alias("chart_rows"),
        (F.col(f"rows_{CHART_DAYS}") >= max(MA_WINDOWS)).alias("ma120_ready"))


def normalise_symbol(col: Column) -> Column:
    """Strip surrounding white space (including Unicode spaces) and upper-case."""
    stripped = F.regexp_replace(col, r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$", "")
    return F.upper(stripped)


def candle_on_date(stored: DataFrame, day, symbols: DataFrame | None = None) -> DataFrame:
    """Stored candle of the requested symbols on one date. ``symbols`` has a
    ``symbol`` column of raw requests; by default every stored symbol."""
    rows = stored.where(F.col("trade_date") == as_date(day)).select(
        "symbol", "trade_date", *CANDLE_COLUMNS)
    if symbols is None:
        return rows
    wanted = symbols.select(normalise_symbol(F.col("symbol")).alias("symbol")).distinct()
    return rows.join(wanted, "symbol", "left_semi")


def period_candles(stored: DataFrame, as_of, days: int = CHART_DAYS) -> DataFrame:
    """Stored rows of the trailing calendar range, oldest first by position."""
    rows = stored.where(in_range(as_of, days)).select("symbol", "trade_date", *CANDLE_COLUMNS)
    return rows.withColumn("position", (F.row_number().over(by_day()) - 1).cast("int"))


def export_candles(stored: DataFrame) -> DataFrame:
    """Stored rows under the feed's field names, with the day as a KST
    midnight time string and a timestamp without time zone."""
    return stored.select(
        "symbol",
        F.concat(F.date_format("trade_date", "yyyy-MM-dd"), F.lit(" 00:00:00"))
        .alias("candle_date_time_kst"),
        F.col("trade_date").cast("timestamp_ntz").alias("chart_date"),
        F.col("open_price").alias("opening_price"),
        "high_price", "low_price",
        F.col("close_price").alias("trade_price"),
        F.col("volume").alias("candle_acc_trade_volume"))


def candle_gaps(stored: DataFrame) -> DataFrame:
    """Maximal runs of missing calendar days inside each symbol's history."""
    nxt = stored.select("symbol", "trade_date",
                        F.lead("trade_date").over(by_day()).alias("_next"))
    gaps = nxt.where(F.datediff("_next", "trade_date") > 1)
    return gaps.select(
        "symbol",
        F.date_add("trade_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "trade_date") - 1).cast("int").alias("missing_days"))


def broken_rules() -> Column:
    """The price rules that a candle breaks, as an array of names."""
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    rules = F.array(
        F.when((o == 0) | (h == 0) | (lo == 0) | (c == 0), F.lit("zero_price")),
        F.when(h < lo, F.lit("high_below_low")),
        F.when(h < F.greatest(o, c), F.lit("high_below_body")),
        F.when(lo > F.least(o, c), F.lit("low_above_body")),
        F.when(F.col("volume") < 0, F.lit("negative_volume")),
    )
    return F.filter(rules, lambda r: r.isNotNull())


def quality_flags(stored: DataFrame) -> DataFrame:
    """One row per stored row and broken price rule."""
    return stored.select("symbol", "trade_date", F.explode(broken_rules()).alias("reason"))


def move_quantiles(stored: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
                   ) -> DataFrame:
    """Per symbol, the approximate quantiles of absolute day-to-day close
    changes (as fractions), from a mergeable sketch per symbol."""
    prev = F.lag("close_price").over(by_day())
    moves = stored.select("symbol", prev.alias("_prev"), "close_price").where(
        F.col("_prev").isNotNull() & (F.col("_prev") != 0))
    moves = moves.select("symbol", F.abs(F.col("close_price") / F.col("_prev") - 1).alias("move"))
    agg = moves.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("moves"),
        F.percentile_approx("move", list(quantiles), accuracy).alias("_q"))
    names = [f"q{int(round(q * 100))}" for q in quantiles]
    return agg.select("symbol", "moves", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def extreme_distance_board(stored: DataFrame, as_of, horizons=HORIZONS) -> DataFrame:
    """Per symbol, the latest close up to ``as_of`` and its percentage
    distance from each period high and low."""
    day = as_of_col(as_of)
    ext = period_extremes(stored, day, horizons)
    last = stored.groupBy("symbol").agg(
        F.max_by("close_price", F.when(F.col("trade_date") <= day, F.col("trade_date")))
        .alias("last_close"))
    board = ext.join(last, "symbol")
    pct = []
    for side in ("high", "low"):
        for n in horizons:
            pct.append(L.percent_change(F.col("last_close"), F.col(f"{side}_{n}"))
                       .alias(f"pct_{side}_{n}"))
    return board.select("symbol", "last_close", *pct)


def close_labels(stored: DataFrame) -> DataFrame:
    return stored.select("symbol", "trade_date",
                         L.price_label(F.col("close_price")).alias("close_label"),
                         L.price_label(F.col("high_price")).alias("high_label"),
                         L.price_label(F.col("low_price")).alias("low_label"))


def close_to_high(stored: DataFrame) -> DataFrame:
    """Distance of each stored close from its day's high, number and label."""
    return stored.select("symbol", "trade_date",
                         L.percent_change(F.col("close_price"), F.col("high_price")).alias("pct"),
                         L.percent_label(F.col("close_price"), F.col("high_price")).alias("label"))


def compact_close_labels(stored: DataFrame) -> DataFrame:
    return stored.select("symbol", "trade_date",
                         L.compact_label(F.col("close_price")).alias("label"))


def candle_directions(stored: DataFrame) -> DataFrame:
    return stored.select("symbol", "trade_date",
                         L.direction(F.col("open_price"), F.col("close_price")).alias("direction"))


def reconcile_history(stored: DataFrame, history: DataFrame) -> DataFrame:
    """Compare stored candles with re-fetched history (one fetch per symbol)
    inside the fetch's first to last day: days on one side only, or with any
    candle value different."""
    symbols = stored.select("symbol").distinct()
    history = history.join(symbols, "symbol", "left_semi")
    bounds = history.groupBy("symbol").agg(F.min("trade_date").alias("_lo"),
                                           F.max("trade_date").alias("_hi"))
    values = F.struct(*[F.col(c) for c in CANDLE_COLUMNS])
    st = (stored.join(bounds, "symbol")
          .where(F.col("trade_date").between(F.col("_lo"), F.col("_hi")))
          .select("symbol", "trade_date", values.alias("s")))
    hi = history.select("symbol", "trade_date", values.alias("h"))
    both = st.join(hi, ["symbol", "trade_date"], "full_outer")
    status = (F.when(F.col("h").isNull(), F.lit("only_store"))
              .when(F.col("s").isNull(), F.lit("only_history"))
              .when(F.col("s") != F.col("h"), F.lit("differs")))
    return (both.select("symbol", "trade_date", status.alias("status"),
                        F.col("s.close_price").alias("store_close"),
                        F.col("h.close_price").alias("history_close"))
            .where(F.col("status").isNotNull()))


def market_breadth(stored: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Per trading day: stored symbols, how many closed above, below or at their
    previous row's close, and how many set a new high or low.

    A new extreme lies beyond all rows of the ``N`` calendar days before. A symbol
    counts only with a row in that range and a history of at least ``N`` days.
    """
    day = F.unix_date("trade_date")
    dated = Window.partitionBy("symbol").orderBy(day)
    before = F.lag("close_price").over(by_day())
    marks = {"up": F.col("close_price") > before, "down": F.col("close_price") < before,
             "flat": F.col("close_price") == before}
    first = F.min(day).over(dated.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    for side in ("high", "low"):
        for n in horizons:
            span, price = dated.rangeBetween(-n, -1), F.col(f"{side}_price")
            beyond = price > F.max(price).over(span) if side == "high" else price < F.min(price).over(span)
            marks[f"new_{side}_{n}"] = beyond & (first <= day - n)
    marked = stored.select("trade_date", *[mark.alias(name) for name, mark in marks.items()])
    return marked.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("symbols"), *[F.count_if(name).alias(name) for name in marks])
