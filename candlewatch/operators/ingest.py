"""Ingest: landed exchange responses -> classes, typed candles and snapshots.

Poll responses (``quote_polls``) carry the unfinished candle of the current
day in element 0. History pages (``history_pages``) carry up to 200 candles,
newest first; a fetch scans its pages in order and stops at the first page
that fails. Copies of a landed row share its id and are counted once.

Bodies are parsed once per landed row; copies are collapsed on the narrow
parsed rows, never by shuffling raw bodies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewatch.functions import candles as C
from candlewatch.sources.schemas import CANDLE_COLUMNS, SNAPSHOT_COLUMNS

#: Writes a table under a name and reads it back.
Save = Callable[[DataFrame, str], DataFrame]


def _all_not_null(names) -> F.Column:
    cond = None
    for name in names:
        cond = F.col(name).isNotNull() if cond is None else cond & F.col(name).isNotNull()
    return cond


def _class_expr(items_ok: F.Column) -> F.Column:
    """Response class from the parsed columns ``_json``/``_is_array``/``n_elements``."""
    return (F.when(F.col("status").isNull(), F.lit(C.NO_RESPONSE))
            .when(F.col("status") != 200, F.lit(C.HTTP_ERROR))
            .when(~F.col("_json"), F.lit(C.INVALID_JSON))
            .when(~F.col("_is_array"), F.lit(C.NOT_ARRAY))
            .when(F.col("n_elements") == 0, F.lit(C.EMPTY))
            .when(~items_ok, F.lit(C.BAD_CANDLE))
            .otherwise(F.lit(C.OK)))


def evaluate_once(df: DataFrame, keep: list[str], exprs: dict) -> DataFrame:
    """Evaluate ``exprs`` exactly once per row, behind a generator.

    Catalyst substitutes column definitions into pushed-down filters; with
    costly expressions (JSON parsing, regular expressions) that multiplies
    the work. Generator output is never substituted, so anything above reads
    plain columns.
    """
    packed = F.struct(*[col.alias(name) for name, col in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def parse_once(df: DataFrame, keep: list[str]) -> DataFrame:
    """Parse each ``body`` exactly once into column ``_v`` (VARIANT).

    The parse sits behind a generator, so Catalyst cannot copy it into the
    filters and projections above (pushed-down predicates substitute column
    definitions, which would otherwise re-parse the body for every field).
    """
    ended = df.select(*keep, "body", F.md5("body").alias("_end"))
    enclosed = evaluate_once(ended, [*keep, "_end"], {"_enclosed": C.enclosed_value(F.col("body"), F.col("_end"))})
    return evaluate_once(enclosed, keep, {"_v": C.only_value(F.col("_enclosed"), F.col("_end"))})


def body_items(df: DataFrame, keep: list[str]) -> DataFrame:
    """Each body's elements as ``_items``, with what its class depends on: ``_json``,
    ``_is_array`` and ``n_elements``.

    Taking the elements out copies the whole body, so it happens once per body and not for
    every column or element that reads them.
    """
    staged = evaluate_once(parse_once(df, keep), keep, {
        "_json": F.col("_v").isNotNull(), "_items": C.body_array(F.col("_v"))})
    is_array = F.col("_items").isNotNull()
    return evaluate_once(staged, [*keep, "_json"], {
        "_is_array": is_array, "n_elements": F.when(is_array, F.size("_items")),
        "_items": F.col("_items")})


def _typed(df: DataFrame, keep: list[str], elem: F.Column, extra: dict[str, F.Column]) -> DataFrame:
    """Read the candle fields of ``elem`` in three generator stages (text, value,
    finite check), so each costly expression runs once per row."""
    staged = evaluate_once(df, keep, {**extra, "_texts": C.candle_texts(elem)})
    parsed, checked = C.typed_from_texts("_texts")
    names = [*keep, *extra]
    staged = evaluate_once(staged, names, parsed)
    return evaluate_once(staged, names, checked)


def classify_polls(polls: DataFrame) -> DataFrame:
    """One row per landed poll (copies included) with its class, array length
    and the typed fields of element 0."""
    keep = ["seq", "symbol", "market", "polled_at", "landed_at", "status"]
    facts = ["_json", "_is_array", "n_elements"]
    typed = _typed(body_items(polls, keep), [*keep, *facts], F.get("_items", F.lit(0)), {})
    valid_first = _all_not_null(C.FIELD_NAMES)
    return (typed.withColumn("class", _class_expr(F.coalesce(valid_first, F.lit(False))))
            .drop("_json", "_is_array"))


def valid_snapshots(polls: DataFrame) -> DataFrame:
    """Typed snapshots of every valid poll landing; copies are NOT collapsed.

    Consumers that aggregate per symbol-day (``min_by``/``max_by``) or that
    drop copies inside their own shuffle use this to avoid an extra shuffle.
    """
    return classify_polls(polls).where(F.col("class") == C.OK).select(*SNAPSHOT_COLUMNS)


def latest_candle(polls: DataFrame) -> DataFrame:
    """One typed snapshot per distinct valid poll (``seq``)."""
    return valid_snapshots(polls).dropDuplicates(["seq"])


def page_elements(pages: DataFrame) -> DataFrame:
    """Every history landing exploded to one row per array element.

    Pages that are not an array, or an empty array, keep one row with a null
    ``position`` so page-level facts survive. Copies are not collapsed here.
    """
    bodies = body_items(pages, ["fetch_id", "page_no", "symbol", "fetched_at", "status"])
    keep = [name for name in bodies.columns if name != "_items"]
    exploded = bodies.select(*keep, F.posexplode_outer("_items").alias("position", "_elem"))
    typed = _typed(exploded, [*keep, "position"], F.col("_elem"),
                   {"candle_date_time_kst": C.day_text(F.col("_elem"))})
    return typed.withColumn("is_valid", F.coalesce(_all_not_null(C.FIELD_NAMES), F.lit(False)))


def page_classes(elements: DataFrame) -> DataFrame:
    """One row per distinct history page with its class and array length."""
    pages = elements.groupBy("fetch_id", "page_no").agg(
        F.first("symbol").alias("symbol"),
        F.first("fetched_at").alias("fetched_at"),
        F.first("status").alias("status"),
        F.first("_json").alias("_json"),
        F.first("_is_array").alias("_is_array"),
        F.first("n_elements").alias("n_elements"),
        F.bool_or(F.col("position").isNotNull() & ~F.col("is_valid")).alias("_has_bad"),
    )
    return (pages.withColumn("class", _class_expr(~F.col("_has_bad")))
            .drop("_json", "_is_array", "_has_bad"))


def parse_candles(pages: DataFrame) -> DataFrame:
    """Every element of every page that is a 200 JSON array, typed; bad fields are null."""
    elements = page_elements(pages).where(
        (F.col("status") == 200) & F.col("_is_array") & F.col("position").isNotNull())
    return (elements.select(
        "fetch_id", "page_no", "position", "symbol", "candle_date_time_kst",
        F.col("trade_date").alias("day_key"),
        F.col("open_price"), F.col("high_price"), F.col("low_price"),
        F.col("close_price").alias("trade_price"),
        F.col("volume").alias("candle_acc_trade_volume"),
        "is_valid")
        .dropDuplicates(["fetch_id", "page_no", "position"]))


def to_daily_rows(pages: DataFrame) -> DataFrame:
    """Every valid candle of every 200 JSON-array page as a stored-candle row.

    Page failures elsewhere in the fetch do not matter here, and a repeated
    day stays a separate row.
    """
    elements = page_elements(pages).where(
        (F.col("status") == 200) & F.col("_is_array") & F.col("is_valid"))
    return (elements.select("fetch_id", "page_no", "position", "symbol", "trade_date",
                            *CANDLE_COLUMNS)
            .dropDuplicates(["fetch_id", "page_no", "position"]))


def fetch_scan(classes: DataFrame) -> DataFrame:
    """Per fetch: how far the in-order page scan gets.

    ``stop_page`` is the first page that is not ok (null when all are ok);
    ``yields`` is false when that page is not an array, which discards the
    whole fetch.
    """
    first_bad = F.min_by(F.struct("page_no", "class"),
                         F.when(F.col("class") != C.OK, F.col("page_no")))
    return (classes.groupBy("fetch_id").agg(
        F.first("symbol").alias("symbol"),
        F.min("fetched_at").alias("started_at"),
        F.count(F.lit(1)).alias("pages"),
        first_bad.alias("_bad"))
        .select("fetch_id", "symbol", "started_at", "pages",
                F.col("_bad.page_no").alias("first_bad_page"),
                F.col("_bad.class").alias("first_bad_class"))
        .withColumn("yields", F.coalesce(F.col("first_bad_class") != C.NOT_ARRAY, F.lit(True))))


def history_candidates(pages: DataFrame, save: Save | None = None
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Shared steps of the history scan.

    Returns ``(elements, classes, scan)``: parsed element rows (one per page and
    position), distinct page classes and the per-fetch scan outcome. ``save`` writes
    the parsed rows and reads them back, so that bodies are parsed once for all that
    a job derives from them; without it each Spark job that reads them parses again.
    """
    elements = page_elements(pages).dropDuplicates(["fetch_id", "page_no", "position"])
    elements = save(elements, "history-pages") if save else elements.repartition("fetch_id")
    classes = page_classes(elements)
    return elements, classes, fetch_scan(classes)


def scanned_candles(elements: DataFrame, scan: DataFrame) -> DataFrame:
    """Valid candles of the pages the scan keeps, one row per element, with
    ``occurrence`` = 1 for the first time its day appears in the fetch by
    ``(page_no, position)``."""
    kept = (elements.where(F.col("position").isNotNull() & F.col("is_valid"))
            .join(scan.select("fetch_id", "first_bad_page", "yields"), "fetch_id")
            .where(F.col("yields") & (F.col("first_bad_page").isNull()
                                      | (F.col("page_no") < F.col("first_bad_page"))))
            .dropDuplicates(["fetch_id", "page_no", "position"]))
    first_seen = Window.partitionBy("fetch_id", "trade_date").orderBy("page_no", "position")
    return kept.withColumn("occurrence", F.row_number().over(first_seen))


def history_from_scan(elements: DataFrame, scan: DataFrame, count: int = 365
                      ) -> tuple[DataFrame, DataFrame]:
    """Per fetch, the newest ``count`` distinct days its kept pages deliver.

    Returns ``(history, repeated)``: the candles, and the later occurrences of
    a day already delivered by the same fetch, as dead-letter rows.
    """
    scanned = scanned_candles(elements, scan)
    newest = Window.partitionBy("fetch_id").orderBy(F.col("trade_date").desc())
    history = (scanned.where(F.col("occurrence") == 1)
               .withColumn("_rank", F.row_number().over(newest))
               .where(F.col("_rank") <= count)
               .select("fetch_id", "symbol", "trade_date", *CANDLE_COLUMNS))
    repeated = (scanned.where(F.col("occurrence") > 1)
                .select(F.lit("history").alias("source"), F.col("fetch_id").alias("response_id"),
                        "page_no", "symbol", F.lit("repeated_day").alias("reason"),
                        "trade_date", F.col("fetched_at").alias("failed_at")))
    return history, repeated


def candle_history(pages: DataFrame, count: int = 365, save: Save | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Per fetch, the newest ``count`` distinct days it delivers, keeping
    earlier pages when a later page fails; plus the repeated-day dead letters."""
    elements, _classes, scan = history_candidates(pages, save)
    return history_from_scan(elements, scan, count)


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Per symbol, its latest fetch: greatest earliest ``fetched_at``, ties to
    the larger ``fetch_id``. Bodies are not read."""
    fetches = pages.groupBy("fetch_id").agg(F.first("symbol").alias("symbol"),
                                            F.min("fetched_at").alias("started_at"))
    return (fetches.groupBy("symbol")
            .agg(F.max_by("fetch_id", F.struct("started_at", "fetch_id")).alias("fetch_id")))


def fetch_outcomes(pages: DataFrame, count: int = 365, save: Save | None = None) -> DataFrame:
    """Per fetch: pages landed, first failing page and class, candles kept."""
    elements, _classes, scan = history_candidates(pages, save)
    history, _repeated = history_from_scan(elements, scan, count)
    kept = history.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("candles_kept"))
    return (scan.join(kept, "fetch_id", "left")
            .select("fetch_id", "symbol", "started_at", "pages", "first_bad_page",
                    "first_bad_class",
                    F.coalesce("candles_kept", F.lit(0)).cast("bigint").alias("candles_kept")))


def page_failures(classes: DataFrame) -> DataFrame:
    """Dead-letter rows of history pages that are not ok."""
    return (classes.where(F.col("class") != C.OK)
            .select(F.lit("history").alias("source"), F.col("fetch_id").alias("response_id"),
                    "page_no", "symbol", F.col("class").alias("reason"),
                    F.lit(None).cast("date").alias("trade_date"),
                    F.col("fetched_at").alias("failed_at")))


def poll_failures(classified: DataFrame) -> DataFrame:
    """Dead-letter rows of poll responses that are not ok (copies once)."""
    return (classified.where(F.col("class") != C.OK)
            .select(F.lit("poll").alias("source"), F.col("seq").alias("response_id"),
                    F.lit(0).alias("page_no"), "symbol", F.col("class").alias("reason"),
                    F.lit(None).cast("date").alias("trade_date"),
                    F.col("polled_at").alias("failed_at"))
            .dropDuplicates(["response_id"]))


def validate_responses(polls: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per distinct poll response and history page with its class."""
    poll_rows = (classify_polls(polls)
                 .select(F.lit("poll").alias("source"), F.col("seq").alias("response_id"),
                         F.lit(0).alias("page_no"), "symbol", "status", "class", "n_elements")
                 .dropDuplicates(["response_id"]))
    page_rows = page_classes(page_elements(pages)).select(
        F.lit("history").alias("source"), F.col("fetch_id").alias("response_id"),
        "page_no", "symbol", "status", "class", "n_elements")
    return poll_rows.unionByName(page_rows)


def dedupe_landings(polls: DataFrame, pages: DataFrame) -> DataFrame:
    """How many times each response was landed; copies collapse to one row."""
    poll_rows = polls.groupBy("seq").agg(
        F.first("symbol").alias("symbol"), F.first("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("copies"))
    page_rows = pages.groupBy("fetch_id", "page_no").agg(
        F.first("symbol").alias("symbol"), F.first("fetched_at").alias("landed_at"),
        F.count(F.lit(1)).alias("copies"))
    return (poll_rows.select(F.lit("poll").alias("source"), F.col("seq").alias("response_id"),
                             F.lit(0).alias("page_no"), "symbol", "landed_at", "copies")
            .unionByName(page_rows.select(F.lit("history").alias("source"),
                                          F.col("fetch_id").alias("response_id"), "page_no",
                                          "symbol", "landed_at", "copies")))


def error_rows(polls: DataFrame, pages: DataFrame, count: int = 365, save: Save | None = None
               ) -> DataFrame:
    """Dead letters: failed polls, failed pages and days a fetch repeated."""
    elements, classes, scan = history_candidates(pages, save)
    _history, repeated = history_from_scan(elements, scan, count)
    return (poll_failures(classify_polls(polls))
            .unionByName(page_failures(classes))
            .unionByName(repeated))
