"""Text labels for alerts and charts, as JVM ``Column`` expressions.

``format_number`` rounds half-even on the exact double, which is how the
alert texts have always been printed; ``format_string('%.2f')`` rounds
half-up and is never used here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewatch.functions.clocks import clock_label
from candlewatch.sources.schemas import HORIZONS


def percent_change(price: Column, ref: Column) -> Column:
    """``((price - ref) / ref) * 100``; null when ``ref`` is null or zero."""
    return F.try_divide(price - ref, ref) * F.lit(100.0)


def percent_label(price: Column, ref: Column) -> Column:
    """Signed two-decimal distance such as ``" (+2.50%)"``.

    Empty when ``ref`` is null, zero or equal to the price. Tiny moves keep
    their sign (``" (-0.00%)"``). No thousands grouping.
    """
    pct = percent_change(price, ref)
    digits = F.regexp_replace(F.format_number(F.abs(pct), 2), ",", "")
    sign = F.when(price > ref, F.lit("+")).otherwise(F.lit("-"))
    return (F.when(ref.isNull() | (ref == 0) | (price == ref), F.lit(""))
            .otherwise(F.concat(F.lit(" ("), sign, digits, F.lit("%)"))))


def price_label(x: Column) -> Column:
    """Whole units, half-even, with comma grouping; ``N/A`` for null."""
    return F.coalesce(F.format_number(x, 0), F.lit("N/A"))


def compact_label(x: Column) -> Column:
    """Axis label: from 10,000 up, thousands truncated toward zero plus ``K``;
    below, the value truncated toward zero. Both with comma grouping."""
    thousands = F.format_number((x / F.lit(1000.0)).try_cast("long"), 0)
    units = F.format_number(x.try_cast("long"), 0)
    return F.when(F.abs(x) >= 10000, F.concat(thousands, F.lit("K"))).otherwise(units)


def direction(open_price: Column, close_price: Column) -> Column:
    """``up`` when the close is above the open, ``down`` below, ``flat`` when equal."""
    return (F.when(close_price > open_price, F.lit("up"))
            .when(close_price < open_price, F.lit("down"))
            .otherwise(F.lit("flat")))


def date_label(day: Column) -> Column:
    """Short axis date, ``yy-MM-dd``."""
    return F.date_format(day, "yy-MM-dd")


@dataclass(frozen=True)
class AlertWording:
    """The alert text template. The defaults are the Korean texts the chat
    channel has always received: the HIGH and LOW titles, the symbol and
    current-price lines, the period labels and the won suffix."""

    high_title: str = "🟥 당일 고가 갱신"      # new daily high
    low_title: str = "🟦 당일 저가 갱신"       # new daily low
    symbol_prefix: str = "종목코드: "          # symbol
    price_prefix: str = "현재가: "             # current price
    day_suffix: str = "일"                     # N-"day"
    high_period: str = "최고가"                # highest price
    low_period: str = "최저가"                 # lowest price
    currency: str = "원"                       # won
    clock_offset_hours: int = 9                # poll time shown in Korean time


def alert_message(alert_type: Column, symbol: Column, price: Column,
                  extremes: dict[int, Column], polled_at: Column,
                  wording: AlertWording = AlertWording()) -> Column:
    """The HTML chat text of an alert: title, symbol, price, one line per
    period extreme with its distance, an empty line, then the poll time."""
    is_high = alert_type == F.lit("HIGH")
    title = F.when(is_high, F.lit(wording.high_title)).otherwise(F.lit(wording.low_title))
    period = F.when(is_high, F.lit(wording.high_period)).otherwise(F.lit(wording.low_period))
    lines = [
        F.concat(F.lit("<b>"), title, F.lit("</b>")),
        F.concat(F.lit("<b>" + wording.symbol_prefix), symbol, F.lit("</b>")),
        F.concat(F.lit(wording.price_prefix), price_label(price), F.lit(wording.currency)),
    ]
    for n in HORIZONS:
        ref = extremes[n]
        lines.append(F.concat(F.lit(f"{n}{wording.day_suffix}"), period, F.lit(": "),
                              price_label(ref), F.lit(wording.currency),
                              percent_label(price, ref)))
    lines.append(F.lit(""))
    lines.append(clock_label(polled_at, wording.clock_offset_hours))
    return F.concat_ws("\n", *lines)
