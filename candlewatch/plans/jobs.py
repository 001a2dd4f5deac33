"""Batch jobs: each reads one data folder and returns its result table.

Every job has the signature ``job(spark, data_dir) -> DataFrame``. Jobs that
own a sink (alerts table, outboxes, dead letters, quarantine, chart series,
candle tables) write it under the lake folder of ``data_dir`` and return
the rows read back; reruns on the same input leave the sinks unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewatch.operators import alerts as A
from candlewatch.operators import breakouts, feed, ingest, series, settled, store, trials, watchlists
from candlewatch.plans.bootstrap import bootstrap_table, bulk_load, latest_history
from candlewatch.plans.inputs import Inputs
from candlewatch.plans.lake import Lake
from candlewatch.sources.schemas import ALERT_COLUMNS, HORIZONS, STORED_COLUMNS

ERROR_COLUMNS = ["source", "response_id", "page_no", "symbol", "reason", "trade_date", "failed_at"]


def _lake(spark: SparkSession, data_dir: str) -> Lake:
    return Lake.for_input(spark, data_dir)


def error_id(df: DataFrame) -> DataFrame:
    """Dead letters keyed by a single null-safe id, so reruns append nothing."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in
             ("source", "response_id", "page_no", "reason", "trade_date")]
    return df.withColumn("error_id", F.sha2(F.concat_ws("|", *parts), 256))


def append_errors(lake: Lake, errors: DataFrame) -> DataFrame:
    stored = lake.append_new(error_id(errors), "error_outbox", ["error_id"])
    return stored.select(*ERROR_COLUMNS)


# Breakouts -----------------------------------------------------------------

def breakout_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert successive once-per-poll runs would raise over the poll log."""
    return Inputs(spark, data_dir).alerts.select(*ALERT_COLUMNS)


def prior_candle_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid poll with its day's stored row and insert/update action."""
    inp = Inputs(spark, data_dir)
    return breakouts.prior_candle_lookup(inp.distinct_snapshots, inp.stored)


def new_high_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-cycle check against the unchanged stored high."""
    return breakouts.new_high_alerts(prior_candle_lookup(spark, data_dir))


def new_low_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-cycle check against the unchanged stored low."""
    return breakouts.new_low_alerts(prior_candle_lookup(spark, data_dir))


def daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts and extremes per symbol and trading day."""
    return breakouts.daily_alert_summary(Inputs(spark, data_dir).alerts)


# Alerts --------------------------------------------------------------------

def _replay(spark: SparkSession, data_dir: str
            ) -> tuple[Inputs, Lake, DataFrame, A.AlertHistory]:
    """Inputs, lake, the alerts and the history their enrichment reads. The
    replay states, day index and alerting polls are written once and read back,
    so the poll log is parsed and replayed once per job."""
    inp = Inputs(spark, data_dir)
    lake = _lake(spark, data_dir)
    states = lake.work_table(inp.states, "replay-states")
    fired = breakouts.fired_alerts(states)
    return inp, lake, fired, A.alert_history(fired, states, inp.stored, save=lake.work_table)


def _context(spark: SparkSession, data_dir: str) -> DataFrame:
    _inp, _lake_, fired, history = _replay(spark, data_dir)
    return A.alert_context(fired.select(*ALERT_COLUMNS), A.period_context(history))


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert with its 5/20/60/120-day extremes just before it."""
    ctx = _context(spark, data_dir)
    return ctx.select("seq", "alert_type", "symbol", "price",
                      *[f"extreme_{n}" for n in HORIZONS], *[f"pct_{n}" for n in HORIZONS])


def alert_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat text of each alert."""
    return A.with_message(_context(spark, data_dir)).select("seq", "alert_type", "symbol",
                                                            "message")


def _enriched(spark: SparkSession, data_dir: str):
    inp, lake, fired, history = _replay(spark, data_dir)
    return inp, lake, history, lake.work_table(A.enrich(fired, history), "alerts")


def enriched_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the alerts table."""
    return _enriched(spark, data_dir)[3].select(*A.ENRICHED_COLUMNS)


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends every alert to the delivery outbox once; photo or text."""
    _inp, lake, history, enriched = _enriched(spark, data_dir)
    rows = A.outbox_rows(enriched, history)
    return lake.append_new(rows, "alert_outbox", ["alert_id"]).select(
        "alert_id", "seq", "alert_type", "symbol", "kind", "message")


def channel_alert_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends each alert once per watchlist channel naming its symbol."""
    inp, lake, _history, enriched = _enriched(spark, data_dir)
    rows = A.channel_fanout(enriched, watchlists.watch_entries(inp.watchlists))
    return lake.append_new(rows, "channel_outbox", ["list_id", "alert_id"]).select(
        "list_id", "channel", "alert_id", "seq", "alert_type", "symbol", "message")


def alert_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series of each alert from the table just before it."""
    _inp, _lake_, fired, history = _replay(spark, data_dir)
    return A.alert_chart_series(fired, history)


# Ingest --------------------------------------------------------------------

def latest_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed snapshot per valid poll."""
    return Inputs(spark, data_dir).distinct_snapshots


def parse_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every landed history page, typed."""
    return ingest.parse_candles(Inputs(spark, data_dir).pages)


def to_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid history candle as a stored-candle row."""
    return ingest.to_daily_rows(Inputs(spark, data_dir).pages)


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every distinct poll response and history page."""
    inp = Inputs(spark, data_dir)
    return ingest.validate_responses(inp.polls, inp.pages)


def dedupe_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing counts per distinct response."""
    inp = Inputs(spark, data_dir)
    return ingest.dedupe_landings(inp.polls, inp.pages)


def candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 365 days per history fetch; repeated days go to the dead letters."""
    inp = Inputs(spark, data_dir)
    history, repeated = ingest.candle_history(inp.pages, save=inp.lake.work_table)
    append_errors(_lake(spark, data_dir), repeated)
    return history


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each history fetch's page scan got."""
    inp = Inputs(spark, data_dir)
    return ingest.fetch_outcomes(inp.pages, save=inp.lake.work_table)


def error_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends every failed poll, failed page and repeated day once."""
    inp = Inputs(spark, data_dir)
    rows = ingest.error_rows(inp.polls, inp.pages, save=inp.lake.work_table)
    return append_errors(_lake(spark, data_dir), rows)


# Watchlists ----------------------------------------------------------------

def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct watched symbols with market code and list count."""
    return watchlists.watchlist_filter(Inputs(spark, data_dir).watchlists)


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched symbols that still need a history backfill."""
    inp = Inputs(spark, data_dir)
    return watchlists.missing_symbols(inp.watchlists, inp.stored)


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched symbol: lists, stored depth, poll success, backfill need."""
    inp = Inputs(spark, data_dir)
    return watchlists.watchlist_coverage(inp.watchlists, inp.stored, inp.classified)


# Candle table --------------------------------------------------------------

def bulk_load_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the candle table loaded from each symbol's latest history fetch."""
    inp = Inputs(spark, data_dir)
    rows, repeated = bulk_load(inp.pages, save=inp.lake.work_table)
    lake = _lake(spark, data_dir)
    append_errors(lake, repeated)
    return lake.publish(rows, "bulk_loaded_candles").select(*STORED_COLUMNS)


def bootstrap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfills watched symbols without stored candles; writes the table."""
    inp = Inputs(spark, data_dir)
    table, errors = bootstrap_table(inp.watchlists, inp.pages, inp.stored, save=inp.lake.work_table)
    lake = _lake(spark, data_dir)
    append_errors(lake, errors)
    return lake.publish(table, "bootstrapped_candles").select(*STORED_COLUMNS)


def insert_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the polls add for days the table lacks."""
    inp = Inputs(spark, data_dir)
    return store.insert_new_days(inp.stored, inp.snapshots)


def update_stored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that newer polls overwrite."""
    inp = Inputs(spark, data_dir)
    return store.update_stored_days(inp.stored, inp.snapshots)


def upsert_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all valid polls; writes and returns the whole table."""
    inp = Inputs(spark, data_dir)
    table = store.upsert_candles(inp.stored, inp.snapshots)
    return _lake(spark, data_dir).publish(table, "upserted_candles").select(*STORED_COLUMNS)


def settle_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrects the upserted table with final candles; writes and returns it."""
    inp = Inputs(spark, data_dir)
    table = settled.settle_candles(store.upsert_candles(inp.stored, inp.snapshots), inp.final_candles)
    return _lake(spark, data_dir).publish(table, "settled_candles").select(*STORED_COLUMNS)


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the price moved after each alert, by the settled candles."""
    inp = Inputs(spark, data_dir)
    table = settled.settle_candles(store.upsert_candles(inp.stored, inp.snapshots), inp.final_candles)
    return settled.alert_outcomes(inp.alerts, table)


def alert_cooldown_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages saved and price movement hidden by waiting times between alerts."""
    inp = Inputs(spark, data_dir)
    table = settled.settle_candles(store.upsert_candles(inp.stored, inp.snapshots), inp.final_candles)
    alerts = inp.lake.work_table(inp.alerts.select(*ALERT_COLUMNS), "fired-alerts")
    held = settled.alert_outcomes(alerts, table).select("seq", "alert_type", "held")
    return trials.alert_cooldown_trial(alerts.join(held, ["seq", "alert_type"]))


def symbol_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final candles against the last snapshot of each polled day."""
    inp = Inputs(spark, data_dir)
    return settled.symbol_day_ranges(inp.distinct_snapshots, inp.final_candles)


def candles_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as it stood at the configured cutoff."""
    inp = Inputs(spark, data_dir)
    return store.candles_as_of(inp.stored, inp.snapshots, inp.cutoff)


def candle_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored candles of every symbol on the report date."""
    inp = Inputs(spark, data_dir)
    return series.candle_on_date(inp.stored, inp.as_of)


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of the trailing 365 calendar days, oldest first."""
    inp = Inputs(spark, data_dir)
    return series.period_candles(inp.stored, inp.as_of, 365)


def export_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows under the feed's field names."""
    return series.export_candles(Inputs(spark, data_dir).stored)


# Series --------------------------------------------------------------------

def period_high(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return series.period_high(inp.stored, inp.as_of)


def period_low(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return series.period_low(inp.stored, inp.as_of)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.moving_averages(Inputs(spark, data_dir).stored)


def chronological_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.chronological_candles(Inputs(spark, data_dir).stored)


def last_n_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.last_n_candles(Inputs(spark, data_dir).stored)


def evenly_spaced_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.evenly_spaced_dates(Inputs(spark, data_dir).stored)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the chart series table as of the report date."""
    inp = Inputs(spark, data_dir)
    frame = series.chart_series(inp.stored, inp.as_of)
    return _lake(spark, data_dir).publish(frame, "chart_series").select(*series.CHART_COLUMNS)


def history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return series.history_depth(inp.stored, inp.as_of)


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.candle_gaps(Inputs(spark, data_dir).stored)


def candle_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes rows that break price rules to a quarantine table."""
    flagged = series.quality_flags(Inputs(spark, data_dir).stored)
    return _lake(spark, data_dir).publish(flagged, "quarantine").select(
        "symbol", "trade_date", "reason")


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.move_quantiles(Inputs(spark, data_dir).stored)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising, falling and record-setting symbols per trading day."""
    return series.market_breadth(Inputs(spark, data_dir).stored)


def extreme_distance_board(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return series.extreme_distance_board(inp.stored, inp.as_of)


def candle_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.candle_directions(Inputs(spark, data_dir).stored)


def percent_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.close_to_high(Inputs(spark, data_dir).stored)


def price_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.close_labels(Inputs(spark, data_dir).stored)


def compact_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.compact_close_labels(Inputs(spark, data_dir).stored)


def store_vs_history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored candles reconciled with each symbol's latest re-fetched history."""
    inp = Inputs(spark, data_dir)
    history, _repeated = latest_history(inp.pages, save=inp.lake.work_table)
    return series.reconcile_history(inp.stored, history)


def repair_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs the stored table from re-fetched history; writes it, and the broken rows left
    to a quarantine table."""
    inp = Inputs(spark, data_dir)
    elements, _classes, scan = ingest.history_candidates(inp.pages, inp.lake.work_table)
    history, _repeated = ingest.history_from_scan(elements, scan)
    lake = _lake(spark, data_dir)
    repaired = lake.publish(store.repair_candles(inp.stored, history, scan), "repaired_candles")
    lake.publish(repaired.where("action = 'unrepaired'").drop("action"), "unrepaired_candles")
    return repaired


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that crossings of the moving averages would have triggered."""
    return trials.crossover_backtest(Inputs(spark, data_dir).stored)


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each pair of symbols on a watchlist moves together."""
    inp = Inputs(spark, data_dir)
    return trials.watchlist_correlations(inp.watchlists, inp.stored)


# Feed health ---------------------------------------------------------------

def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_health_daily(Inputs(spark, data_dir).classified)


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.late_landings(Inputs(spark, data_dir).polls)


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.poll_gaps(Inputs(spark, data_dir).distinct_snapshots)


def intraday_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles of the polled prices."""
    return feed.intraday_candles(Inputs(spark, data_dir).distinct_snapshots)


def unseen_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.unseen_extremes(Inputs(spark, data_dir).snapshots)


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.approx_active_symbols(Inputs(spark, data_dir).snapshots)


def time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.time_labels(Inputs(spark, data_dir).distinct_snapshots)

