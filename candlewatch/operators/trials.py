"""What-if reports: other waiting times between alerts, averages as trading signals,
and how alike the symbols of a watchlist move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewatch.operators import series
from candlewatch.operators.watchlists import watch_entries

COOLDOWNS = (0, 10, 60, 240)
CROSSINGS = ((5, 20), (20, 60), (60, 120))
#: By what share of the slow average the fast one must exceed it.
MARGIN = 1e-9
#: Changes that spread by less than this have no correlation.
LEAST_SPREAD = 1e-12


def _after_cooldown(alerts: Column, minutes: int) -> Column:
    """Fold a day's alerts in poll order to what is sent when each message starts a pause."""
    def send(state: Column, alert: Column) -> Column:
        due = state["last"].isNull() | (alert["at"] - state["last"] >= minutes * 60_000_000)
        known = due & alert["held"].isNotNull()
        return F.struct(
            F.when(due, alert["at"]).otherwise(state["last"]).alias("last"),
            F.when(due, alert["price"]).otherwise(state["price"]).alias("price"),
            (state["sent"] + due.cast("long")).alias("sent"),
            (state["judged"] + known.cast("long")).alias("judged"),
            (state["held"] + (known & F.coalesce(alert["held"], F.lit(False))).cast("long")).alias("held"))

    nothing, none = F.lit(0).cast("long"), F.lit(None)
    start = F.struct(none.cast("long").alias("last"), none.cast("double").alias("price"),
                     nothing.alias("sent"), nothing.alias("judged"), nothing.alias("held"))
    return F.aggregate(alerts, start, send)


def alert_cooldown_trial(alerts: DataFrame, cooldowns=COOLDOWNS) -> DataFrame:
    """Messages sent per symbol and alert type if repeated alerts of a day had to wait.

    ``alerts`` has ``held`` (``alert_outcomes``) and ``polled_at``. ``held_pct`` is the share
    of sent alerts whose day closed beyond the broken level, ``missed_pct`` how far the price
    still moved after the last message of a day, on average.
    """
    day = alerts.groupBy("symbol", "trade_date", "alert_type").agg(F.array_sort(F.collect_list(F.struct(
        F.unix_micros("polled_at").alias("at"), "seq", "price", "held"))).alias("alerts"))
    trials = F.array(*[F.struct(F.lit(n).alias("cooldown_minutes"), _after_cooldown(F.col("alerts"), n).alias("end"))
                       for n in cooldowns])
    tried = day.select("symbol", "alert_type", F.size("alerts").alias("n"),
                       F.element_at("alerts", -1)["price"].alias("last_price"), F.inline(trials))
    missed = F.try_divide(F.abs(F.col("last_price") - F.col("end.price")), F.col("end.price")) * 100
    return tried.groupBy("cooldown_minutes", "symbol", "alert_type").agg(
        F.sum("n").alias("alerts"), F.sum("end.sent").alias("sent"),
        (F.try_divide(F.sum("end.held"), F.sum("end.judged")) * 100).alias("held_pct"),
        F.avg(missed).alias("missed_pct"))


def crossover_backtest(stored: DataFrame, crossings=CROSSINGS) -> DataFrame:
    """Every purchase that the moving averages would have triggered, with its return.

    Buys at the close of the first row on which the fast average lies above the slow one,
    and sells at the close of the next row on which it doesn't. A symbol's first row with
    both averages starts no trade. Trades still open are valued at the symbol's last close.
    """
    pairs = F.array(*[F.struct(F.lit(fast).alias("fast"), F.lit(slow).alias("slow"),
                               F.col(f"ma{fast}").alias("_fast"), F.col(f"ma{slow}").alias("_slow"))
                      for fast, slow in crossings])
    rows = series.moving_averages(stored).select("symbol", "trade_date", "close_price", F.inline(pairs)).where(
        F.col("_fast").isNotNull() & F.col("_slow").isNotNull())
    whole = Window.partitionBy("symbol", "fast", "slow")
    by_day = whole.orderBy("trade_date")
    up = F.col("_fast") - F.col("_slow") > MARGIN * F.col("_slow")
    turns = rows.withColumn("_up", up).select(
        "*", F.lag("_up").over(by_day).alias("_before"),
        F.max_by("close_price", "trade_date").over(whole).alias("_last")).where("_up <> _before")
    # Turns alternate, so the one after a purchase is its sale.
    trades = turns.select(
        "symbol", "fast", "slow", F.col("trade_date").alias("buy_date"), F.col("close_price").alias("buy_price"),
        F.lead("trade_date").over(by_day).alias("sell_date"), F.lead("close_price").over(by_day).alias("sell_price"),
        "_up", "_last").where("_up")
    gain = F.try_divide(F.coalesce("sell_price", "_last") - F.col("buy_price"), F.col("buy_price")) * 100
    return trades.withColumn("return_pct", gain).drop("_up", "_last")


def watchlist_correlations(watchlists: DataFrame, stored: DataFrame) -> DataFrame:
    """Pearson correlation of the daily changes of each pair of symbols on a list.

    A change needs the candle of the calendar day before. ``days`` counts the days on
    which both symbols have one; the correlation is null below two, or where a symbol
    hardly moved. A pair on several lists is computed once.
    """
    listed = watch_entries(watchlists).select("list_id", "symbol").join(
        stored.select("symbol").distinct(), "symbol", "left_semi")
    pairs = listed.toDF("symbol_a", "list_id").join(listed.toDF("symbol_b", "list_id"), "list_id").where(
        "symbol_a < symbol_b")
    before = F.lag(F.struct("trade_date", "close_price")).over(series.by_day())
    changes = stored.select("symbol", "trade_date", "close_price", before.alias("_b")).where(
        (F.datediff("trade_date", "_b.trade_date") == 1) & (F.col("_b.close_price") != 0)).select(
        "symbol", "trade_date", (F.col("close_price") / F.col("_b.close_price") - 1).alias("change"))
    both = (pairs.select("symbol_a", "symbol_b").distinct()
            .join(changes.toDF("symbol_a", "trade_date", "a"), "symbol_a")
            .join(changes.toDF("symbol_b", "trade_date", "b"), ["symbol_b", "trade_date"]))
    moved = [F.max(c) - F.min(c) >= LEAST_SPREAD for c in "ab"]
    alike = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    found = both.groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("days"),
        F.when((F.count(F.lit(1)) > 1) & moved[0] & moved[1], alike).alias("correlation"))
    return pairs.join(found, ["symbol_a", "symbol_b"], "left").select(
        "list_id", "symbol_a", "symbol_b", F.coalesce("days", F.lit(0)).cast("long").alias("days"), "correlation")
