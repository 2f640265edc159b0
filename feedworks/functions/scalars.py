"""Scalar column logic: labels, signals, guarded ratios, time helpers, text formats.

Everything here returns a ``Column`` built from JVM-side functions so that it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "mean", "small_count", "pct_change", "ratio", "classify_volatility", "classify_volume", "trading_signal",
    "signal_from_sums", "hour_of", "day_of", "midnight", "ts_literal", "lookback_start", "lookback",
    "seconds_between", "one_decimal", "null_last_key",
]


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def mean(c) -> Column:
    """Mean of the non-NULL values as a double: exact decimal sum over the count.

    Spark's ``avg`` on a decimal rounds at 12 decimal places, which is a
    relative error of 1e-8 on prices near 1e-4; the double quotient is exact
    to the last bit instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """Percent change against ``previous``; NULL when it is 0 or NULL."""
    return F.when(previous != 0, (current.cast("double") - previous.cast("double"))
                  / previous.cast("double") * 100.0)


def classify_volatility(pct: Column) -> Column:
    """'High' above 5 % absolute hourly move, 'Medium' above 2 %, else 'Low' (NULL too)."""
    return (F.when(F.abs(pct) > 5, "High").when(F.abs(pct) > 2, "Medium").otherwise("Low"))


def classify_volume(pct: Column) -> Column:
    """'High' above +50 % signed volume change, 'Medium' above +20 %, else 'Low'."""
    return F.when(pct > 50, "High").when(pct > 20, "Medium").otherwise("Low")


def trading_signal(price_gt_ma20: Column, price_lt_ma20: Column,
                   ma20_gt_ma50: Column, ma20_lt_ma50: Column) -> Column:
    """First matching label; a NULL comparison counts as false."""
    gt20, lt20 = _true(price_gt_ma20), _true(price_lt_ma20)
    return (F.when(gt20 & _true(ma20_gt_ma50), "STRONG_BUY")
            .when(gt20, "BUY")
            .when(lt20 & _true(ma20_lt_ma50), "STRONG_SELL")
            .when(lt20, "SELL")
            .otherwise("HOLD"))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def signal_from_sums(price: Column, sum20: Column, n20: Column, sum50: Column, n50: Column) -> Column:
    """Trading signal compared exactly in decimal.

    ``price > ma_20`` is tested as ``price * n20 > sum20`` and
    ``ma_20 > ma_50`` as ``sum20 * n50 > sum50 * n20``, so a price equal to
    its own mean is neither above nor below it.  Sums are ``DECIMAL(30,8)``
    and counts at most 99 are cast to ``DECIMAL(2,0)``, so every product
    fits 38 digits at scale 8; wider operands would make Spark round the
    products to 6 decimals and could flip a comparison of tiny prices.
    """
    d20 = small_count(n20)
    d50 = small_count(n50)
    sum20, sum50 = sum20.cast("decimal(30,8)"), sum50.cast("decimal(30,8)")
    lhs_p, rhs_p = price * d20, sum20
    lhs_m, rhs_m = sum20 * d50, sum50 * d20
    valid20 = n20 > 0
    valid50 = (n20 > 0) & (n50 > 0)
    return trading_signal(valid20 & (lhs_p > rhs_p), valid20 & (lhs_p < rhs_p),
                          valid50 & (lhs_m > rhs_m), valid50 & (lhs_m < rhs_m))


def small_count(n: Column, max_rows: int = 99) -> Column:
    """A frame's row count as the narrowest decimal holding ``max_rows``, for exact products."""
    return n.cast(f"decimal({len(str(max_rows))},0)")


def hour_of(ts: Column) -> Column:
    """Timestamp truncated to the hour, kept as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def day_of(ts: Column) -> Column:
    """Timestamp truncated to midnight, kept as TIMESTAMP_NTZ."""
    return F.to_date(ts).cast("timestamp_ntz")


def ts_literal(value: datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def midnight(value: datetime) -> datetime:
    return datetime(value.year, value.month, value.day)


def lookback_start(as_of: datetime, *, hours: float = 0, days: float = 0,
                   from_midnight: bool = False) -> datetime:
    """Start of a trailing window: ``as_of`` (or its midnight) minus the interval."""
    anchor = midnight(as_of) if from_midnight else as_of
    return anchor - timedelta(hours=hours, days=days)


def lookback(column: str, as_of: datetime, *, hours: float = 0, days: float = 0,
             from_midnight: bool = False, inclusive: bool = False) -> Column:
    """Trailing-window predicate with no upper bound: ``column > start`` (or ``>=``).

    ``start`` is ``as_of`` (or its midnight) minus the interval.  The
    comparison is of a bare column with a literal, so Spark pushes it into
    the Parquet scan.
    """
    start = ts_literal(lookback_start(as_of, hours=hours, days=days, from_midnight=from_midnight))
    return F.col(column) >= start if inclusive else F.col(column) > start


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (negative when reversed)."""
    return F.floor(F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1_000_000)).cast("bigint")


def one_decimal(x: Column) -> Column:
    """Text with one decimal, rounded half away from zero, no grouping."""
    return F.round(x.cast("decimal(38,10)"), 1).cast("decimal(38,1)").cast("string")


def null_last_key(ts: Column) -> Column:
    """Sort helper: 0 for a present value, 1 for NULL, so NULLs come last ascending."""
    return F.when(ts.isNull(), 1).otherwise(0)
