"""Market indicators over raw ticks: staging, moving averages, VWAP, rollups, signals.

Tick order inside a pair is ``timestamp`` ascending with NULLs last, then
``id``.  Offsets count rows, not time.  A NULL pair is one pair of its own,
and pair text is compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions import scalars as X
from feedworks.operators import blocks as B
from feedworks.operators.joins import BROADCAST_ROW_LIMIT, join_null_safe
from feedworks.operators.parallel import deal

PAIR = ["pair"]
PERIODS = (20, 50)


def _sum_col(n: int) -> str:
    return f"_sum_{n}"


def _cnt_col(n: int) -> str:
    return f"_n_{n}"


# ---------------------------------------------------------------- staging


def ticker_rows(raw_ticks: DataFrame) -> DataFrame:
    """Ticker rows only; legacy rows never enter a frame."""
    return raw_ticks.filter(F.col("type") == "ticker")


def quote_metrics(ticks: DataFrame, *more: str | Column) -> DataFrame:
    """Price, calendar parts, spread, spread percentage and daily range per tick, and any ``more`` columns."""
    spread = F.col("ask") - F.col("bid")
    return ticks.select(
        "id", "type", "pair", F.col("last").alias("price"), "bid", "ask", "high", "low", "volume",
        "timestamp", "source",
        F.year("timestamp").alias("year"), F.month("timestamp").alias("month"),
        F.dayofmonth("timestamp").alias("day"),
        spread.alias("spread"),
        F.when(F.col("bid") > 0, spread.cast("double") / F.col("bid").cast("double") * 100.0)
        .otherwise(F.lit(0.0)).alias("spread_percentage"),
        (F.col("high") - F.col("low")).alias("daily_range"), *more,
    )


def _running_totals(window: Window) -> list[Column]:
    """Running price sum and non-NULL count, the inputs of :func:`_ma_frames`."""
    run = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return [F.coalesce(F.sum("price").over(run), F.lit(0).cast("decimal(30,8)")).alias("_run_sum"),
            F.count("price").over(run).alias("_run_n")]


def _ma_frames(periods: Sequence[int], window: Window) -> list[Column]:
    """Sum and non-NULL count of the last n prices: running totals minus those n rows back.

    O(1) per row, where a sliding frame re-adds up to n decimals per row; the
    difference of exact decimal totals is exact.  Rows fewer than n from the
    start of the partition subtract nothing, which is the short frame.
    """
    out = []
    for n in periods:
        back_sum = F.coalesce(F.lag("_run_sum", n).over(window), F.lit(0).cast("decimal(30,8)"))
        back_n = F.coalesce(F.lag("_run_n", n).over(window), F.lit(0))
        count = (F.col("_run_n") - back_n).alias(_cnt_col(n))
        total = F.when(F.col("_run_n") > back_n,
                       (F.col("_run_sum") - back_sum).cast("decimal(30,8)")).alias(_sum_col(n))
        out += [total, count]
    return out


def _with_moving_sums(rows: DataFrame, periods: Sequence[int], window: Window) -> DataFrame:
    return (rows.select("*", *_running_totals(window))
            .select("*", *_ma_frames(periods, window)).drop("_run_sum", "_run_n"))


def _ma_values(periods: Sequence[int]) -> list[Column]:
    return [X.ratio(F.col(_sum_col(n)), F.col(_cnt_col(n))).alias(f"ma_{n}") for n in periods]


#: Parts of a volume-weighted price and the decimals that hold their sums.
VWAP_TERMS = {"whole": "decimal(37,8)", "rest": "decimal(37,16)", "volume": "decimal(30,8)"}


def _vwap_terms() -> dict[str, Column]:
    """Price times whole volume, price times the rest of the volume, and volume.

    One product of the two decimals would need 41 digits, so Spark would cut its last ones,
    which is most of what a small price and volume have.
    """
    whole = F.floor("volume").cast("decimal(12,0)")
    return {"whole": F.col("price") * whole,
            "rest": F.col("price") * (F.col("volume") - whole).cast("decimal(9,8)"), "volume": F.col("volume")}


def _day_number() -> Column:
    """Days since 1970, which follow the order of time; ticks without a time make up the last day."""
    return F.coalesce(F.datediff("timestamp", F.lit("1970-01-01").cast("date")), F.lit(2**31 - 1)).alias("_day")


def _vwap_offsets(placed: DataFrame, part: list[str]) -> DataFrame:
    """Sums of the price's parts over earlier blocks of a (pair, day), per block and day."""
    per_block = (placed.filter(~F.col(B.CONTEXT)).withColumn("_day", _day_number()).groupBy(*part)
                 .agg(*[F.sum(value).alias(f"_b{name}") for name, value in _vwap_terms().items()]))
    day_keys = PAIR + ["_day"]
    earlier = (Window.partitionBy(*day_keys).orderBy(B.BLOCK_SEG, B.BLOCK)
               .rowsBetween(Window.unboundedPreceding, -1))
    return per_block.select(*part, *[F.sum(f"_b{name}").over(earlier).alias(f"_o{name}") for name in VWAP_TERMS])


def windowed_ticks(staged: DataFrame, periods: Sequence[int] = PERIODS, vwap: bool = False,
                   target_rows: int | None = None,
                   broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add moving-average sums/counts and, optionally, the daily running VWAP.

    Adds ``_sum_n``/``_n_n`` for each period (exact decimal sums and non-NULL
    counts) and ``vwap``.  One small aggregate first measures the largest
    pair.  If every pair fits in one block of ``target_rows`` the windows run
    per pair directly.  Otherwise one shuffle on ``(pair, block)`` carries
    the rows: the moving averages run per block with context copies, the
    VWAP per ``(pair, block, day)`` plus the totals of the same day's
    earlier blocks.
    """
    target_rows = B.block_rows(staged.sparkSession, target_rows)
    sizes = staged.groupBy(*PAIR).count().agg(F.max("count"), F.sum("count"), F.count(F.lit(1)))
    largest, total, keys = sizes.first()
    if (largest or 0) <= target_rows:
        return _windows(deal(staged, total or 0, *PAIR), PAIR, periods, vwap)
    lookback = max(periods) - 1 if periods else 0
    # Each pair and segment (timed, untimed) yields at most rows / target_rows + 1 blocks.
    bound = total // target_rows + 2 * keys
    placed, small = B.assign_blocks(staged, PAIR, "timestamp", "id", lookback, target_rows,
                                    broadcast_limit, max_blocks=bound)
    part = B.block_partition(PAIR)
    offsets = _vwap_offsets(placed, part + ["_day"]) if vwap else None
    out = _windows(deal(placed, total, *part), part, periods, vwap, context=True, broadcast=small, offsets=offsets)
    return out.drop(B.BLOCK_SEG, B.BLOCK)


def _windows(rows: DataFrame, part: list[str], periods: Sequence[int], vwap: bool,
             context: bool = False, broadcast: bool = True, offsets: DataFrame | None = None) -> DataFrame:
    order = B.order_columns("timestamp", "id")
    out = rows
    if vwap:
        out = out.withColumn("_day", _day_number())
    if periods:
        # With the day in front, which changes no order, the rows are sorted once for both kinds of windows.
        w = Window.partitionBy(*part).orderBy(*([F.col("_day").asc()] if vwap else []), *order)
        out = _with_moving_sums(out, periods, w)
    if context:
        out = out.filter(~F.col(B.CONTEXT)).drop(B.CONTEXT)
    if vwap:
        vpart = part + ["_day"]
        wv = (Window.partitionBy(*vpart).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.select("*", *[F.sum(value).over(wv).alias(f"_r{name}") for name, value in _vwap_terms().items()])
        if context:
            out = join_null_safe(out, offsets, vpart, broadcast_right=broadcast)
        else:
            out = out.select("*", *[F.lit(None).alias(f"_o{name}") for name in VWAP_TERMS])
        whole, rest, volume = (_add_nullable(F.col(f"_o{name}"), F.col(f"_r{name}"), dtype)
                               for name, dtype in VWAP_TERMS.items())
        out = out.withColumn("vwap", F.try_divide(whole.cast("double") + rest.cast("double"), volume.cast("double")))
        out = out.drop("_day", *[f"_{side}{name}" for side in "ro" for name in VWAP_TERMS])
    return out


def _add_nullable(a: Column, b: Column, dtype: str) -> Column:
    """``a + b`` treating one NULL side as absent, NULL only when both are.

    Both sides are cast to one fixed decimal first: adding two wide decimals
    would otherwise make Spark drop a digit of scale.
    """
    a, b = a.cast(dtype), b.cast(dtype)
    zero = F.lit(0).cast(dtype)
    return F.when(a.isNull() & b.isNull(), F.lit(None).cast(dtype)).otherwise(
        F.coalesce(a, zero) + F.coalesce(b, zero))


STAGED_COLUMNS = ["id", "type", "pair", "price", "bid", "ask", "high", "low", "volume",
                  "timestamp", "source", "year", "month", "day", "spread", "spread_percentage",
                  "ma_20", "ma_50", "daily_range", "vwap"]


def stage_ticks(raw_ticks: DataFrame, target_rows: int | None = None) -> DataFrame:
    """The staged ticker model: quote metrics, 20/50-tick moving averages, daily VWAP."""
    ticks = ticker_rows(raw_ticks).withColumnRenamed("last", "price")
    out = windowed_ticks(ticks, PERIODS, vwap=True, target_rows=target_rows)
    # The quote metrics need no other row, so the sorted and windowed rows go without them.
    return quote_metrics(out.withColumnRenamed("price", "last"), "vwap", *_ma_values(PERIODS)).select(*STAGED_COLUMNS)


def moving_averages(raw_ticks: DataFrame, periods: Sequence[int] = PERIODS,
                    target_rows: int | None = None) -> DataFrame:
    """Mean price of the last n ticker rows of the pair, current row included."""
    rows = ticker_rows(raw_ticks).select("id", "pair", "timestamp", F.col("last").alias("price"))
    out = windowed_ticks(rows, periods, vwap=False, target_rows=target_rows)
    return out.select("id", "pair", "timestamp", "price", *_ma_values(periods))


def running_vwap(raw_ticks: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Volume-weighted average price of the pair so far that calendar day."""
    rows = ticker_rows(raw_ticks).select("id", "pair", "timestamp", F.col("last").alias("price"),
                                         "volume")
    out = windowed_ticks(rows, (), vwap=True, target_rows=target_rows)
    return out.select("id", "pair", "timestamp", "price", "volume", "vwap")


def tick_signals(raw_ticks: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Trading signal of every staged ticker row from its price and moving averages."""
    rows = ticker_rows(raw_ticks).select("id", "pair", "timestamp", F.col("last").alias("price"))
    out = windowed_ticks(rows, PERIODS, vwap=False, target_rows=target_rows)
    return out.select("id", "pair", "timestamp", "price", *_ma_values(PERIODS),
                      _signal().alias("signal"))


def _signal() -> Column:
    return X.signal_from_sums(F.col("price"), F.col(_sum_col(20)), F.col(_cnt_col(20)),
                              F.col(_sum_col(50)), F.col(_cnt_col(50)))


# ---------------------------------------------------------------- rollups


def hourly_prices(raw_ticks: DataFrame) -> DataFrame:
    """Per pair and hour: price, quote and volume rollup of the staged ticker rows."""
    staged = quote_metrics(ticker_rows(raw_ticks))
    return (staged.groupBy("pair", X.hour_of(F.col("timestamp")).alias("hour"))
            .agg(X.mean("price").alias("avg_price"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 X.mean("bid").alias("avg_bid"),
                 X.mean("ask").alias("avg_ask"),
                 X.mean("spread").alias("avg_spread"),
                 F.avg("spread_percentage").alias("avg_spread_percentage"),
                 F.sum("volume").cast("decimal(30,8)").alias("total_volume"),
                 F.count(F.lit(1)).alias("data_points")))


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Per pair and day, over hourly rows: every hour weighs the same."""
    return (hourly.groupBy("pair", X.day_of(F.col("hour")).alias("day"))
            .agg(F.avg("avg_price").alias("daily_avg_price"),
                 F.min("avg_price").alias("daily_min_price"),
                 F.max("avg_price").alias("daily_max_price"),
                 F.avg("avg_spread_percentage").alias("daily_avg_spread_pct"),
                 F.sum("total_volume").cast("decimal(30,8)").alias("daily_total_volume"),
                 F.count(F.lit(1)).alias("hourly_intervals")))


MART_COLUMNS = ["pair", "hour", "avg_price", "avg_bid", "avg_ask", "avg_spread",
                "avg_spread_percentage", "total_volume", "data_points", "prev_hour_price",
                "pct_change", "prev_hour_volume", "volume_pct_change", "prev_hour_spread_pct",
                "spread_pct_change", "daily_avg_price", "daily_min_price", "daily_max_price",
                "daily_avg_spread_pct", "daily_total_volume", "hourly_intervals",
                "volatility_level", "volume_trend"]


def hourly_market_analytics(hourly: DataFrame) -> DataFrame:
    """The hourly mart: changes against the previous hour, the day's rollup, labels.

    The day's rollup is an unordered window over ``(pair, day)`` on the same
    partitioning as the previous-hour lag, so the hourly table is shuffled
    once and never joined with itself.  Like the join it replaces, it leaves
    the daily columns NULL where pair or hour is NULL.
    """
    by_pair = Window.partitionBy("pair").orderBy(F.col("hour").asc_nulls_last())
    day = X.day_of(F.col("hour"))
    by_day = Window.partitionBy("pair", day)
    known = F.col("pair").isNotNull() & F.col("hour").isNotNull()

    def daily(c: Column) -> Column:
        return F.when(known, c.over(by_day))

    out = hourly.select(
        "pair", "hour", "avg_price", "avg_bid", "avg_ask", "avg_spread", "avg_spread_percentage",
        "total_volume", "data_points",
        F.lag("avg_price").over(by_pair).alias("prev_hour_price"),
        F.lag("total_volume").over(by_pair).alias("prev_hour_volume"),
        F.lag("avg_spread_percentage").over(by_pair).alias("prev_hour_spread_pct"),
        daily(F.avg("avg_price")).alias("daily_avg_price"),
        daily(F.min("avg_price")).alias("daily_min_price"),
        daily(F.max("avg_price")).alias("daily_max_price"),
        daily(F.avg("avg_spread_percentage")).alias("daily_avg_spread_pct"),
        daily(F.sum("total_volume")).cast("decimal(30,8)").alias("daily_total_volume"),
        daily(F.count(F.lit(1))).alias("hourly_intervals"),
    )
    out = (out.withColumn("pct_change", X.pct_change(F.col("avg_price"), F.col("prev_hour_price")))
           .withColumn("volume_pct_change",
                       X.pct_change(F.col("total_volume"), F.col("prev_hour_volume")))
           .withColumn("spread_pct_change",
                       F.col("avg_spread_percentage") - F.col("prev_hour_spread_pct"))
           .withColumn("volatility_level", X.classify_volatility(F.col("pct_change")))
           .withColumn("volume_trend", X.classify_volume(F.col("volume_pct_change"))))
    return out.select(*MART_COLUMNS)


# ---------------------------------------------------------------- latest rows


def latest_ticks(raw_ticks: DataFrame, k: int = 5) -> DataFrame:
    """The k newest raw ticks of all pairs (NULL stamps last, ties by id descending)."""
    top = (raw_ticks.select("id", "pair", "last", "bid", "ask", "volume", "timestamp")
           .orderBy(F.col("timestamp").desc_nulls_last(), F.col("id").desc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("timestamp").desc_nulls_last(),
                                              F.col("id").desc()))
    return top.select(rank.cast("int").alias("rank"), "id", "pair", "last", "bid", "ask",
                      "volume", "timestamp")


def _latest_with_ma(raw_ticks: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Newest ticker row per pair with its moving-average sums.

    Only the newest ``max(periods)`` rows of each pair can reach the newest
    row's frames; a ranked filter keeps them, and Spark applies that limit on
    both sides of the shuffle, so a hot pair sends at most that many rows.
    """
    depth = max(periods)
    rows = ticker_rows(raw_ticks).select("id", "pair", "timestamp", F.col("last").alias("price"))
    newest_first = Window.partitionBy("pair").orderBy(F.col("timestamp").desc_nulls_last(),
                                                      F.col("id").desc())
    cand = rows.withColumn("_rn", F.row_number().over(newest_first)).filter(F.col("_rn") <= depth)
    w = Window.partitionBy("pair").orderBy(*B.order_columns("timestamp", "id"))
    return _with_moving_sums(cand, periods, w).filter(F.col("_rn") == 1).drop("_rn")


def latest_prices(raw_ticks: DataFrame) -> DataFrame:
    """Each coin's newest staged price with its moving averages, over all history."""
    out = _latest_with_ma(raw_ticks)
    return out.select(F.col("pair").alias("coin"), F.col("price").alias("current_price"),
                      *_ma_values(PERIODS), "id", "timestamp")


# ---------------------------------------------------------------- summaries


def price_summary(raw_ticks: DataFrame, as_of: datetime, hours: float = 24) -> DataFrame:
    """Per coin over raw ticks (legacy rows included) after ``as_of - hours``."""
    recent = raw_ticks.filter(X.lookback("timestamp", as_of, hours=hours))
    return (recent.groupBy(F.col("pair").alias("coin"))
            .agg(F.count(F.lit(1)).alias("data_points"),
                 X.mean("last").alias("avg_price"),
                 F.min("last").alias("min_price"), F.max("last").alias("max_price"),
                 F.stddev_samp("last").alias("price_volatility")))


DAILY_COLUMNS = ["coin", "day", "avg_price", "min_price", "max_price", "volatility",
                 "data_points", "pct_above_ma20"]


def daily_price_summary(raw_ticks: DataFrame, as_of: datetime | None, days: int | None = 30,
                        with_ma: bool = True,
                        target_rows: int | None = None) -> DataFrame:
    """Per coin and day after midnight of ``as_of`` minus ``days``.

    The 20-tick moving average sees history before the cutoff: the rows kept
    are those after the cutoff plus, per pair, the 19 newest rows before it
    (a per-pair limit applied before the shuffle), which are exactly the rows
    the kept rows' frames can reach.  ``days=None`` keeps all history.
    ``with_ma=False`` skips the moving average when only prices are needed.
    """
    rows = ticker_rows(raw_ticks).select("id", "pair", "timestamp", F.col("last").alias("price"))
    cutoff = None
    if days is not None:
        cutoff = X.ts_literal(X.lookback_start(as_of, days=days, from_midnight=True))
    if with_ma:
        if cutoff is not None:
            before = rows.filter(F.col("timestamp") <= cutoff)
            newest_first = Window.partitionBy("pair").orderBy(F.col("timestamp").desc(),
                                                              F.col("id").desc())
            context = (before.withColumn("_rn", F.row_number().over(newest_first))
                       .filter(F.col("_rn") <= 19).drop("_rn"))
            rows = rows.filter(F.col("timestamp") > cutoff).unionByName(context)
        rows = windowed_ticks(rows, (20,), vwap=False, target_rows=target_rows)
        above = F.coalesce(
            (F.col(_cnt_col(20)) > 0)
            & (F.col("price") * X.small_count(F.col(_cnt_col(20))) > F.col(_sum_col(20))),
            F.lit(False))
    else:
        above = F.lit(False)
    if cutoff is not None:
        rows = rows.filter(F.col("timestamp") > cutoff)
    out = (rows.groupBy(F.col("pair").alias("coin"), X.day_of(F.col("timestamp")).alias("day"))
           .agg(X.mean("price").alias("avg_price"),
                F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                F.stddev_samp("price").alias("volatility"),
                F.count(F.lit(1)).alias("data_points"),
                (F.count_if(above) / F.count(F.lit(1))).alias("pct_above_ma20")))
    if not with_ma:
        out = out.withColumn("pct_above_ma20", F.lit(None).cast("double"))
    return out.select(*DAILY_COLUMNS)


def coin_baseline(daily: DataFrame) -> DataFrame:
    """Per coin: mean daily volatility and mean daily price; each day weighs the same."""
    return daily.groupBy("coin").agg(F.avg("volatility").alias("avg_daily_volatility"),
                                     F.avg("avg_price").alias("avg_price_30d"))


def market_dashboard(raw_ticks: DataFrame, daily: DataFrame) -> DataFrame:
    """Latest price and moving averages of each coin against its 30-day baseline.

    The baseline has one row per coin, so the join is small on both sides;
    AQE broadcasts it at run time.
    """
    latest = _latest_with_ma(raw_ticks).withColumnRenamed("pair", "coin")
    base = coin_baseline(daily)
    joined = latest.join(base, "coin", "inner")
    return joined.select(
        "coin", F.col("price").alias("current_price"), *_ma_values(PERIODS),
        "avg_daily_volatility", "avg_price_30d",
        X.pct_change(F.col("price"), F.col("avg_price_30d")).alias("pct_change_30d"),
        _signal().alias("signal"))


def price_trends(daily_all: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Percent change of the daily mean against 7 and 30 rows earlier, last ``days`` days."""
    w = Window.partitionBy("coin").orderBy(F.col("day").asc_nulls_last())
    lagged = daily_all.select("coin", "day", "avg_price",
                              F.lag("avg_price", 7).over(w).alias("_p7"),
                              F.lag("avg_price", 30).over(w).alias("_p30"))
    return (lagged.filter(X.lookback("day", as_of, days=days, from_midnight=True, inclusive=True))
            .select("coin", "day", "avg_price",
                    X.pct_change(F.col("avg_price"), F.col("_p7")).alias("weekly_change"),
                    X.pct_change(F.col("avg_price"), F.col("_p30")).alias("monthly_change")))


def daily_returns(daily: DataFrame, as_of: datetime, lookback_days: int = 30) -> DataFrame:
    """Forward return of the daily mean price, as a fraction, over recent days."""
    w = Window.partitionBy("coin").orderBy(F.col("day").asc_nulls_last())
    recent = daily.filter(X.lookback("day", as_of, days=lookback_days, from_midnight=True))
    nxt = F.lead("avg_price").over(w)
    return recent.select("coin", "day", "avg_price",
                         F.when(F.col("avg_price") != 0,
                                (nxt - F.col("avg_price")) / F.col("avg_price"))
                         .alias("daily_return"))


def sharpe_ratio(returns: DataFrame, coin: str | None = None) -> DataFrame:
    """Annualised mean over sample deviation of daily returns, no risk-free rate."""
    if coin is not None:
        returns = returns.filter(F.col("coin") == coin)
    sd = F.stddev_samp("daily_return")
    return returns.groupBy("coin").agg(
        F.when((F.count("daily_return") >= 2) & (sd != 0),
               F.avg("daily_return") / sd * F.sqrt(F.lit(365.0))).alias("sharpe_ratio"))


def volatility_report(daily: DataFrame, as_of: datetime | None = None,
                      start_date: date | None = None, end_date: date | None = None,
                      min_volatility: float = 0.05) -> DataFrame:
    """Per coin, its days in ``[start_date, end_date]`` with volatility above the floor.

    ``most_volatile_days`` lists those days most volatile first, ties by the
    earlier day; its length is bounded by the days in the range.
    """
    if end_date is None:
        end_date = as_of.date()
    if start_date is None:
        start_date = end_date - timedelta(days=7)
    d = F.to_date("day")
    picked = daily.filter(d.between(F.lit(start_date), F.lit(end_date))
                          & (F.col("volatility") > F.lit(min_volatility)))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("volatility")).alias("k"),
                                                  d.alias("d"))))
    return (picked.groupBy("coin")
            .agg(F.avg("volatility").alias("avg_volatility"),
                 F.max("volatility").alias("max_volatility"),
                 F.count(F.lit(1)).alias("volatile_days"),
                 F.transform(ranked, lambda x: x["d"]).alias("most_volatile_days"))
            .orderBy(F.col("avg_volatility").desc_nulls_last(), F.col("coin")))


# ---------------------------------------------------------------- studies over all history


def backtest_signals(signals: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Per coin and signal: how the price had moved ``horizon_hours`` later.

    ``signals`` comes from :func:`tick_signals`.  A row's exit is its pair's first
    priced row at or after its own time plus the horizon, the smallest id of equal
    times.  Each row enters one time line twice, as a possible exit at its own time
    and as a question at the later one.  The time line is read backwards day by day; a
    question with no exit left on its day takes the first of the pair's next day that
    has one, so no task holds all rows of a pair.  Rows without pair are left out;
    those without price or time count as signals that are not measured.
    """
    at, price = F.col("timestamp"), F.col("price")
    usable = price.isNotNull() & (price != 0) & at.isNotNull()
    exit_row = F.when(price.isNotNull() & at.isNotNull(), F.struct(at.alias("time"), F.col("id").alias("id"), price.alias("price")))
    no_exit, no_signal = F.lit(None).cast("struct<time:timestamp_ntz,id:bigint,price:decimal(20,8)>"), F.lit(None).cast("string")
    later = at + F.make_dt_interval(hours=F.lit(horizon_hours))
    line = signals.filter(F.col("pair").isNotNull()).select("pair", F.inline(F.array(
        F.struct(at.alias("at"), F.col("id").alias("order"), exit_row.alias("exit"), no_signal.alias("signal"), price.alias("entry")),
        F.struct(F.when(usable, later).alias("at"), F.lit(None).cast("bigint").alias("order"), no_exit.alias("exit"),
                 F.col("signal").alias("signal"), F.when(usable, price).alias("entry")))))
    timed = line.filter(F.col("at").isNotNull()).withColumn("day", F.to_date("at"))
    backwards = (Window.partitionBy("pair", "day").orderBy(F.col("at").desc(), F.col("order").desc_nulls_last())
                 .rowsBetween(Window.unboundedPreceding, 0))
    same_day = timed.withColumn("found", F.last("exit", ignorenulls=True).over(backwards)).filter(F.col("signal").isNotNull())
    following = Window.partitionBy("pair").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_days = timed.groupBy("pair", "day").agg(F.min("exit").alias("first")).select(
        "pair", "day", F.last("first", ignorenulls=True).over(following).alias("next"))
    answered = same_day.join(next_days, ["pair", "day"]).select(
        "pair", "signal", "entry", F.coalesce("found", "next")["price"].alias("exit"))
    untimed = line.filter(F.col("at").isNull() & F.col("signal").isNotNull()).select(
        "pair", "signal", "entry", F.lit(None).cast("decimal(20,8)").alias("exit"))
    measured = F.count("exit")
    return answered.unionByName(untimed).groupBy(F.col("pair").alias("coin"), "signal").agg(
        F.count(F.lit(1)).alias("signals"), measured.alias("measured"),
        F.avg(X.pct_change(F.col("exit"), F.col("entry"))).alias("avg_change_pct"),
        F.try_divide(F.count_if(F.col("exit") > F.col("entry")), measured).alias("rise_share"))


#: Returns that differ by less are equal; what is left is rounding of the daily means.
SAME_RETURN = 1e-13


def return_correlations(daily_all: DataFrame) -> DataFrame:
    """Per two coins: days on which both have a return, and how closely these moved together.

    A return compares a day's mean price with that of the calendar day before.  Every
    two coins get a row, also without a common day, as the result lists all
    combinations.  Its input has one row per coin and day.
    """
    rows = daily_all.filter(F.col("coin").isNotNull() & F.col("day").isNotNull()).select(
        "coin", F.to_date("day").alias("day"), "avg_price")
    day_before = Window.partitionBy("coin").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    previous = F.first("avg_price").over(day_before)
    returns = rows.withColumn("change", F.when(previous != 0, (F.col("avg_price") - previous) / previous))
    a, b = (returns.filter(F.col("change").isNotNull()).select(F.col("coin").alias(f"coin_{x}"), "day", F.col("change").alias(x))
            for x in "ab")
    moves = [F.max(x) - F.min(x) > SAME_RETURN for x in "ab"]
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    common = (a.join(b, "day").filter("coin_a < coin_b").groupBy("coin_a", "coin_b")
              .agg(F.count(F.lit(1)).alias("days"), F.when(moves[0] & moves[1], correlation).alias("correlation")))
    # Each coin with those before it, from one row per coin.
    before = F.collect_list("coin").over(Window.orderBy("coin").rowsBetween(Window.unboundedPreceding, -1))
    pairs = (rows.select("coin").distinct().withColumn("before", before)
             .select(F.explode("before").alias("coin_a"), F.col("coin").alias("coin_b")))
    return pairs.join(common, ["coin_a", "coin_b"], "left").select(
        "coin_a", "coin_b", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        F.when(F.abs("correlation") > 1, F.signum("correlation")).otherwise(F.col("correlation")).alias("correlation"))
