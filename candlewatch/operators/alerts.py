"""Alert enrichment: period context, messages, outbox routing and charts.

An alert is raised by a poll at ``(polled_at, seq)``. Its context is read
from "the table before it": the stored table with every snapshot applied
that came earlier in poll order. The alert's own day therefore shows the
previous poll (so a price can exceed its own 120-day high), and nothing
later leaks in. ``as_of`` is the UTC date of the poll, and "N days" means
``trade_date >= as_of - N`` with no upper bound.

How the table before each alert is found without a per-alert scan:

* ``day_index`` holds one row per symbol-day known anywhere: the stored row
  and, from the applied snapshots, the first and last poll key, the first
  open and the last values (an aggregation with map-side combine).
* Nearly always the earlier days were last polled before the alert. Their
  extremes come from one window over the day index, joined on the alert's day.
* Other alerts probe the calendar days of their range with an equi-join on
  ``(symbol, day)``. A day whose polls all came before the alert shows its
  last values; a day first polled after the alert shows its stored row.
* Only days that were being polled around the alert's time ("open" days)
  need an as-of lookup; those rare probes are merged into that day's
  applied snapshots and resolved with the bucketed running-last primitive.
* Days beyond the alert's own time can only be in the table if stored or
  created by a future-dated poll; only such days are joined by symbol.

``alert_history`` prepares the day index and the alerting polls; a job that
writes both once gives every later step a short plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewatch.functions import labels as L
from candlewatch.functions.clocks import utc_date
from candlewatch.operators import series
from candlewatch.operators.ordered import DEFAULT_BUCKET_SECONDS, previous_value, time_bucket
from candlewatch.sources.schemas import ALERT_COLUMNS, CANDLE_COLUMNS, HORIZONS

DAY = ["symbol", "trade_date"]
OUTBOX_HISTORY_DAYS = 365
# Order in which snapshots reach the table: by poll for a replay of the log,
# by landing for a stream that applies polls as they arrive.
POLL_ORDER = ("polled_at", "seq")
LANDING_ORDER = ("landed_at", "seq")


def order_key(order=POLL_ORDER) -> Column:
    return F.struct(F.col(order[0]).alias("t"), F.col(order[1]).alias("seq"))


def alert_id(symbol: Column, polled_at: Column, seq: Column, alert_type: Column) -> Column:
    """A stable id of an alert, the same on every run and distinct per alert."""
    return F.sha2(F.concat_ws("|", symbol, F.unix_micros(polled_at).cast("string"),
                              seq.cast("string"), alert_type), 256)


def day_index(states: DataFrame, stored: DataFrame, order=POLL_ORDER) -> DataFrame:
    """One row per symbol-day in the stored table or the applied snapshots."""
    key = order_key(order)
    applied = states.groupBy(*DAY).agg(
        F.min(key).alias("first_key"),
        F.min_by("open_price", key).alias("first_open"),
        F.max(key).alias("last_key"),
        F.max_by(F.struct(*[F.col(c) for c in CANDLE_COLUMNS[1:]]), key).alias("last"))
    kept = stored.select(*DAY, F.struct(*[F.col(c) for c in CANDLE_COLUMNS]).alias("stored"))
    return kept.join(applied, DAY, "full_outer")


def poll_alerts(alerts: DataFrame, index: DataFrame, order=POLL_ORDER) -> DataFrame:
    """One row per alerting poll (HIGH and LOW of one poll share it) with its
    own day's row as it stood before the poll."""
    polls = alerts.select("seq", "symbol", "trade_date", "polled_at", *_extra(order),
                          "prev_high", "prev_low", "prev_close", "prev_volume"
                          ).dropDuplicates(["seq"])
    own = index.select(*DAY, "stored", "first_open")
    joined = polls.join(own, DAY, "left")
    return joined.select(
        "seq", "symbol", "trade_date", "polled_at", *_extra(order),
        utc_date(F.col("polled_at")).alias("as_of"),
        order_key(order).alias("key"),
        F.struct(
            F.coalesce(F.col("stored.open_price"), F.col("first_open")).alias("open_price"),
            F.col("prev_high").alias("high_price"),
            F.col("prev_low").alias("low_price"),
            F.col("prev_close").alias("close_price"),
            F.col("prev_volume").alias("volume")).alias("own_row"))


def _extra(order) -> list[str]:
    """The ordering time column when it is not the poll time."""
    return [order[0]] if order[0] != "polled_at" else []


def _resolved_state() -> tuple[Column, Column]:
    """State of a probed day at the probe's key, and whether it needs an
    as-of lookup (the day was polled both before and after the key)."""
    key, first, last = F.col("key"), F.col("first_key"), F.col("last_key")
    stored = F.col("stored")
    after_all = F.struct(
        F.coalesce(F.col("stored.open_price"), F.col("first_open")).alias("open_price"),
        *[F.col(f"last.{c}").alias(c) for c in CANDLE_COLUMNS[1:]])
    state = (F.when(last.isNull(), stored)
             .when(key > last, after_all)
             .when(key < first, stored))
    is_open = last.isNotNull() & (key >= first) & (key <= last)
    return state, is_open


def table_before(polls: DataFrame, index: DataFrame, states: DataFrame, days_back: int,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS, order=POLL_ORDER) -> DataFrame:
    """Rows of the table before each alerting poll with ``trade_date >=
    as_of - days_back``: columns ``seq``, ``symbol``, ``as_of``,
    ``trade_date`` and the candle columns."""
    probe_cols = ["seq", "symbol", "trade_date", "polled_at", *_extra(order), "as_of", "key"]
    last_day = F.date_add(F.greatest("as_of", utc_date(F.col(order[0]))), 1)
    days = F.sequence(F.date_sub("as_of", days_back), last_day)
    near = (polls.select(*probe_cols, F.explode(days).alias("day"))
            .where(F.col("day") != F.col("trade_date")))
    indexed = index.withColumnRenamed("trade_date", "day")
    near = near.join(indexed, ["symbol", "day"], "inner")

    # Later days are in the table only if stored or first polled ahead of their time.
    earliest = polls.groupBy("symbol").agg(F.min(last_day).alias("_earliest"))
    ahead = F.col("stored").isNotNull() | (
        F.col("day") > F.date_add(utc_date(F.col("first_key.t")), 1))
    far_days = (indexed.where(ahead).join(earliest, "symbol")
                .where(F.col("day") > F.col("_earliest")).drop("_earliest"))
    far = (polls.select(*probe_cols, last_day.alias("_last_day")).join(far_days, "symbol")
           .where((F.col("day") > F.col("_last_day")) & (F.col("day") != F.col("trade_date")))
           .drop("_last_day"))
    probes = near.unionByName(far)

    state, is_open = _resolved_state()
    probes = probes.withColumn("_state", state).withColumn("_open", is_open)
    settled = probes.where(~F.col("_open")).select("seq", "symbol", "as_of", "day", "_state")

    time_col = order[0]
    open_probes = probes.where(F.col("_open")).select(
        F.col("symbol"), F.col("day").alias("trade_date"), F.col(time_col).alias("_t"),
        F.col("seq").alias("_probe_seq"), "as_of",
        F.coalesce(F.col("stored.open_price"), F.col("first_open")).alias("_open_price"))
    open_days = open_probes.select(*DAY).distinct()
    versions = (states.join(open_days, DAY, "left_semi")
                .select(*DAY, F.col(time_col).alias("_t"), "seq",
                        F.lit(None).cast("bigint").alias("_probe_seq"),
                        F.lit(None).cast("date").alias("as_of"),
                        F.lit(None).cast("double").alias("_open_price"),
                        F.struct(*[F.col(c) for c in CANDLE_COLUMNS[1:]]).alias("_v")))
    probe_rows = open_probes.select(
        *DAY, "_t", F.col("_probe_seq").alias("seq"), "_probe_seq", "as_of",
        "_open_price", F.lit(None).cast(versions.schema["_v"].dataType).alias("_v"))
    merged = versions.unionByName(probe_rows)
    looked_up = previous_value(merged, DAY, ["_t", "seq"], F.col("_v"),
                               time_bucket(F.col("_t"), bucket_seconds), "_asof")
    resolved = looked_up.where(F.col("_probe_seq").isNotNull()).select(
        F.col("_probe_seq").alias("seq"), "symbol", "as_of", F.col("trade_date").alias("day"),
        F.struct(F.col("_open_price").alias("open_price"),
                 *[F.col(f"_asof.{c}").alias(c) for c in CANDLE_COLUMNS[1:]]).alias("_state"))

    own = polls.select("seq", "symbol", "as_of", F.col("trade_date").alias("day"),
                       F.col("own_row").alias("_state"))
    own = own.where(F.col("day") >= F.date_sub("as_of", days_back))
    rows = settled.unionByName(resolved).unionByName(own).where(F.col("_state").isNotNull())
    return rows.select("seq", "symbol", "as_of", F.col("day").alias("trade_date"),
                       *[F.col(f"_state.{c}").alias(c) for c in CANDLE_COLUMNS])


def with_settled(polls: DataFrame, index: DataFrame) -> DataFrame:
    """Mark alerting polls whose history is ``settled``: every earlier day of
    the symbol was last polled before them, no later day was polled before them
    and no later day is stored. Found with one window per symbol over the day
    index (one row per day)."""
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    after = by_day.rowsBetween(1, Window.unboundedFollowing)
    neighbours = index.select(
        *DAY,
        F.max("last_key").over(before).alias("_prev_last"),
        F.min("first_key").over(after).alias("_next_first"),
        F.max(F.when(F.col("stored").isNotNull(), F.col("trade_date"))).over(after)
        .alias("_later_stored"))
    settled = ((F.col("_prev_last").isNull() | (F.col("key") > F.col("_prev_last")))
               & (F.col("_next_first").isNull() | (F.col("key") < F.col("_next_first")))
               & F.col("_later_stored").isNull())
    return polls.join(neighbours, DAY, "left").select(
        *polls.columns, F.coalesce(settled, F.lit(False)).alias("settled"))


@dataclass(frozen=True)
class AlertHistory:
    """What the enrichment of a set of alerts reads."""

    #: One row per alerting poll, marked by ``with_settled``.
    polls: DataFrame
    #: One row per symbol-day.
    index: DataFrame
    states: DataFrame
    order: tuple[str, str]
    #: Keeps an intermediate table under a name; see ``alert_history``.
    save: Callable[[DataFrame, str], DataFrame]


def alert_history(alerts: DataFrame, states: DataFrame, stored: DataFrame, order=POLL_ORDER,
                  save: Callable[[DataFrame, str], DataFrame] = lambda df, name: df
                  ) -> AlertHistory:
    """Prepare the enrichment of ``alerts``. ``save`` may write a table that
    several steps read and return it read back (``Lake.work_table``)."""
    index = save(day_index(states, stored, order), "day-index")
    polls = save(with_settled(poll_alerts(alerts, index, order), index), "alerting-polls")
    return AlertHistory(polls, index, states, order, save)


def split_shared(polls: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split alerting polls into those whose table before them, apart from
    their own day, is shared by every poll of that symbol-day, and the rest.

    A settled poll whose own day lies in the trailing range of ``days``, and not
    ahead of its time, shares its history: the earlier days show their final
    rows and its own day is the newest row.
    """
    shared = F.col("settled") & F.col("trade_date").between(
        F.date_sub("as_of", days), F.date_add("as_of", 1))
    return polls.where(shared), polls.where(~shared)


def final_rows(index: DataFrame) -> DataFrame:
    """Each symbol-day at its final state, or as stored when it was never polled."""
    final = F.struct(
        F.coalesce(F.col("stored.open_price"), F.col("first_open")).alias("open_price"),
        *[F.col(f"last.{c}").alias(c) for c in CANDLE_COLUMNS[1:]])
    state = F.when(F.col("last_key").isNotNull(), final).otherwise(F.col("stored"))
    return index.select(*DAY, state.alias("_s")).where(F.col("_s").isNotNull()).select(*DAY, "_s.*")


def day_extremes(index: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Per symbol-day, the extremes of the days before it in each trailing range.

    ``_high_N_0`` counts from the day itself and ``_high_N_1`` from the day before, for
    polls made while the UTC date was still that one. All ranges share one sorted window
    over a table with one row per day. A range is put together from the days that each
    shorter one lacks, so the window reads every earlier day once and not once per range.
    """
    by_date = Window.partitionBy("symbol").orderBy(F.unix_date("trade_date"))
    ends = sorted(horizons)
    parts = {}
    for n, shorter in zip(ends, [0, *ends]):
        parts[f"{n}"] = by_date.rangeBetween(-n, -shorter - 1)
        parts[f"{n}_next"] = by_date.rangeBetween(-n - 1, -n - 1)
    rows = final_rows(index).select(
        *DAY, *[F.max("high_price").over(span).alias(f"high_{part}") for part, span in parts.items()],
        *[F.min("low_price").over(span).alias(f"low_{part}") for part, span in parts.items()])

    def whole(side: str, n: int, late: int, combine) -> Column:
        found = [F.col(f"{side}_{end}") for end in ends if end <= n]
        found += [F.col(f"{side}_{n}_next")] if late else []
        return (combine(*found) if len(found) > 1 else found[0]).alias(f"_{side}_{n}_{late}")

    return rows.select(*DAY, *[whole(side, n, late, combine) for n in horizons for late in (0, 1)
                               for side, combine in (("high", F.greatest), ("low", F.least))])


def shared_extremes(shared: DataFrame, extremes: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Context extremes of polls with a shared history: those of the days before,
    from ``day_extremes``, combined with the poll's own row."""
    late = F.col("trade_date") > F.col("as_of")

    def whole(side: str, n: int, combine) -> Column:
        before = F.when(late, F.col(f"_{side}_{n}_1")).otherwise(F.col(f"_{side}_{n}_0"))
        return F.nullif(combine(before, F.col(f"own_row.{side}_price")), F.lit(0.0)).alias(f"{side}_{n}")

    return shared.join(extremes, DAY, "left").select(
        "seq", *[whole(side, n, combine) for n in horizons
                 for side, combine in (("high", F.greatest), ("low", F.least))])


def final_series(index: DataFrame) -> DataFrame:
    """Each symbol's days at their final state, numbered ``rn`` oldest first, as rows of a
    chart: moving averages over all rows so far, direction and labels. ``cum`` is the exact
    sum of all closes so far (one row per symbol-day, a small table)."""
    rows = final_rows(index).withColumnRenamed("trade_date", "day")
    by_day = Window.partitionBy("symbol").orderBy("day")
    zero = F.lit(0).cast(series.MA_DECIMAL)
    rows = rows.select("*", F.row_number().over(by_day).alias("rn"),
                       F.sum(F.col("close_price").cast(series.MA_DECIMAL)).over(
                           by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))

    def newest(n: int) -> Column:
        return F.col("cum") - F.coalesce(F.lag("cum", n).over(by_day), zero)

    return rows.select(
        *rows.columns,
        *[(newest(w).cast("double") / F.lit(float(w))).alias(f"ma{w}") for w in series.MA_WINDOWS],
        *_row_labels(F.col("day"), F.col("open_price"), F.col("close_price")))


def _row_labels(day: Column, open_price: Column, close_price: Column) -> list[Column]:
    return [L.direction(open_price, close_price).alias("direction"), L.date_label(day).alias("date_label"),
            L.compact_label(close_price).alias("close_label")]


def shared_charts(shared: DataFrame, fs: DataFrame, days: int = series.CHART_DAYS,
                  n: int = series.CHART_ROWS) -> DataFrame:
    """Chart series of alerts with a shared history, without per-alert windows;
    ``fs`` is the ``final_series`` of the day index.

    The history rows of such an alert are the final-state rows of its symbol
    numbered ``first_rn .. last_rn`` (its trailing range up to the day before
    its own day), and its own row comes last. An average over history rows is
    that of the symbol's series, valid when its rows lie inside the range; the
    own row's averages add its close to the newest ones.

    Each alert meets its symbol's series as one array and takes its part of it. Chart rows
    outnumber alerts a hundred times, so they are made last and never shuffled. The merge join
    puts those of a symbol together, where Parquet stores their repeated values once.
    """
    # Row number of the first row on or after the start of each trailing range.
    polls = shared.withColumn("_start", F.date_sub("as_of", days))
    starts = polls.select("symbol", F.col("_start").alias("day"), F.lit(None).cast("int").alias("rn"),
                          F.lit(True).alias("_wanted")).distinct()
    onwards = (Window.partitionBy("symbol").orderBy("day")
               .rangeBetween(Window.currentRow, Window.unboundedFollowing))
    first_rows = (fs.select("symbol", "day", "rn", F.lit(False).alias("_wanted")).unionByName(starts)
                  .withColumn("first_rn", F.min("rn").over(onwards)).where("_wanted")
                  .select("symbol", F.col("day").alias("_start"), "first_rn"))
    own_rn = fs.select("symbol", F.col("day").alias("trade_date"), F.col("rn").alias("_own_rn"))
    polls = polls.join(own_rn, DAY).join(first_rows, ["symbol", "_start"]).select(
        "seq", "alert_type", "symbol", "trade_date", "own_row", "first_rn",
        (F.col("_own_rn") - 1).alias("last_rn"))
    polls = polls.select(
        "*", (F.greatest(F.col("last_rn") - F.col("first_rn") + 1, F.lit(0)) + 1).alias("total"))
    polls = polls.select("*", F.least("total", F.lit(n)).alias("kept"))

    row = F.struct("rn", *[c for c in fs.columns if c not in ("symbol", "rn")])
    whole = fs.groupBy("symbol").agg(F.sort_array(F.collect_list(row)).alias("_series"))
    met = polls.join(whole.hint("merge"), "symbol")

    # The newest kept - 1 rows of the range, then the alert's own row.
    history = F.slice("_series", F.greatest(F.col("last_rn") - F.col("kept") + 2, F.lit(1)), F.col("kept") - 1)
    own_open, own_close = F.col("own_row.open_price"), F.col("own_row.close_price")
    zero = F.lit(0).cast(series.MA_DECIMAL)

    def cum(rn: Column) -> Column:
        return F.coalesce(F.get("_series", rn - 1)["cum"], zero)

    own = F.struct(
        (F.col("last_rn") + 1).alias("rn"), F.col("trade_date").alias("day"),
        *[F.col(f"own_row.{c}").alias(c) for c in CANDLE_COLUMNS],
        F.lit(None).cast(fs.schema["cum"].dataType).alias("cum"),
        *[((cum(F.col("last_rn")) - cum(F.col("last_rn") - (w - 1)) + own_close.cast(series.MA_DECIMAL)).cast("double")
           / F.lit(float(w))).alias(f"ma{w}") for w in series.MA_WINDOWS],
        *_row_labels(F.col("trade_date"), own_open, own_close))
    rows = met.select("seq", "alert_type", "symbol", "last_rn", "total", "kept",
                      series.tick_positions(F.col("kept")).alias("_ticks"),
                      F.inline(F.concat(history, F.array(own))))

    back = F.col("last_rn") + 1 - F.col("rn")
    position = (F.col("kept") - 1 - back).cast("int")
    return rows.select(
        "seq", "alert_type", "symbol", F.col("day").alias("trade_date"), *CANDLE_COLUMNS,
        *[F.when(F.col("total") - back >= w, F.col(f"ma{w}")).alias(f"ma{w}") for w in series.MA_WINDOWS],
        position.alias("position"), "direction", "date_label", "close_label",
        F.array_contains("_ticks", position).alias("is_tick"))


def context_extremes(before: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Per alerting poll: highest high and lowest low of each trailing range
    of the table before it; null when empty or 0."""
    aggs = []
    for n in horizons:
        cond = F.col("trade_date") >= F.date_sub("as_of", n)
        aggs.append(F.nullif(F.max(F.when(cond, F.col("high_price"))), F.lit(0.0)).alias(f"high_{n}"))
        aggs.append(F.nullif(F.min(F.when(cond, F.col("low_price"))), F.lit(0.0)).alias(f"low_{n}"))
    return before.groupBy("seq").agg(*aggs)


def period_context(history: AlertHistory, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   horizons=HORIZONS) -> DataFrame:
    """Per alerting poll, ``high_N``/``low_N`` of the table just before it.
    Polls with a shared history use the extremes of their day; the rest probe
    their own trailing range."""
    shared, other = split_shared(history.polls, 0)
    found = shared_extremes(shared, day_extremes(history.index, horizons), horizons)
    if other.isEmpty():
        return found
    before = table_before(other, history.index, history.states, max(horizons), bucket_seconds,
                          history.order)
    return found.unionByName(context_extremes(before, horizons))


def alert_context(alerts: DataFrame, extremes: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Each alert with its four period extremes and the price's distance."""
    joined = alerts.join(extremes, "seq", "left")
    is_high = F.col("alert_type") == "HIGH"
    cols = []
    for n in horizons:
        cols.append(F.when(is_high, F.col(f"high_{n}")).otherwise(F.col(f"low_{n}"))
                    .alias(f"extreme_{n}"))
    with_ext = joined.select(*alerts.columns, *cols)
    pct = [L.percent_change(F.col("price"), F.col(f"extreme_{n}")).alias(f"pct_{n}")
           for n in horizons]
    return with_ext.select("*", *pct)


def with_message(context: DataFrame, wording: L.AlertWording = L.AlertWording(),
                 horizons=HORIZONS) -> DataFrame:
    extremes = {n: F.col(f"extreme_{n}") for n in horizons}
    return context.withColumn("message", L.alert_message(
        F.col("alert_type"), F.col("symbol"), F.col("price"), extremes, F.col("polled_at"),
        wording))


ENRICHED_COLUMNS = ["alert_id", "symbol", "alert_type", "trade_date", "polled_at", "seq", "price",
                    "prev_high", "prev_low", *[f"extreme_{n}" for n in HORIZONS],
                    *[f"pct_{n}" for n in HORIZONS], "message"]


def enrich(alerts: DataFrame, history: AlertHistory,
           bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Alerts with id, context, distances and message (the alerts table)."""
    context = alert_context(alerts.select(*ALERT_COLUMNS), period_context(history, bucket_seconds))
    return with_message(context).withColumn(
        "alert_id", alert_id(F.col("symbol"), F.col("polled_at"), F.col("seq"),
                             F.col("alert_type"))).select(*ENRICHED_COLUMNS)


def outbox_rows(enriched: DataFrame, history: AlertHistory, days: int = OUTBOX_HISTORY_DAYS,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The alerts as outbox rows: ``photo`` when the table before the alert has a row of the
    symbol in the trailing ``days`` range (a chart can be drawn), else ``text``. The alert's
    own day is always in that table, so only alerts whose day lies outside the range need
    the full lookup; without any, the messages stay where they are."""
    drawn = F.col("trade_date") >= F.date_sub(utc_date(F.col("polled_at")), days)
    rest = history.polls.where(~drawn)
    if not rest.isEmpty():
        found = (table_before(rest, history.index, history.states, days, bucket_seconds, history.order)
                 .select("seq").distinct().withColumn("_found", F.lit(True)))
        enriched = enriched.join(found, "seq", "left")
        drawn = drawn | F.coalesce("_found", F.lit(False))
    return enriched.select("alert_id", "seq", "alert_type", "symbol",
                           F.when(drawn, "photo").otherwise("text").alias("kind"), "message")


def alert_chart_series(alerts: DataFrame, history: AlertHistory,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The chart series of each alert, from the table before it."""
    shared, other = split_shared(history.polls, series.CHART_DAYS)
    types = alerts.select("seq", "alert_type").distinct()
    finals = history.save(final_series(history.index), "final-series")
    frames = shared_charts(shared.join(types, "seq"), finals).select("seq", "alert_type", *series.CHART_COLUMNS)
    if other.isEmpty():
        return frames
    before = table_before(other, history.index, history.states, series.CHART_DAYS, bucket_seconds,
                          history.order)
    return frames.unionByName(series.chart_frame(before, ["seq"], None).join(types, "seq")
                              .select("seq", "alert_type", *series.CHART_COLUMNS))


def channel_fanout(enriched: DataFrame, entries: DataFrame) -> DataFrame:
    """Each alert once per watchlist that names its symbol."""
    return enriched.join(entries, "symbol").select(
        "list_id", "channel", "alert_id", "seq", "alert_type", "symbol", "message")
