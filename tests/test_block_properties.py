"""Property: blocked moving averages and VWAP equal plain per-pair windows on any input."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.operators import market as M
from tests.frames import assert_same_rows

BASE = datetime(2026, 8, 3)

row = st.tuples(
    st.sampled_from(["a", "b", None]),                                  # pair, NULL included
    st.one_of(st.none(), st.integers(0, 400).map(lambda m: BASE + timedelta(minutes=m * 7))),
    st.one_of(st.none(), st.integers(1, 10_000).map(lambda c: Decimal(c) / 100)),   # price
    st.integers(0, 5).map(Decimal),                                      # volume
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=1, max_size=160), target=st.integers(1, 40))
def test_blocked_equals_plain(spark, rows, target):
    data = [(i, "ticker", p, price, price, price, price, price, vol, ts, "s", BASE)
            for i, (p, ts, price, vol) in enumerate(rows)]
    ticks = spark.createDataFrame(data, schemas.TICKS)
    got = M.stage_ticks(ticks, target_rows=target).select("id", "ma_20", "ma_50", "vwap")
    order = [F.col("timestamp").asc_nulls_last(), F.col("id")]
    w = Window.partitionBy("pair").orderBy(*order)
    wv = (Window.partitionBy("pair", F.to_date("timestamp")).orderBy(*order)
          .rowsBetween(Window.unboundedPreceding, 0))
    plain = ticks.select(
        "id", F.avg("last").over(w.rowsBetween(-19, 0)).cast("double"),
        F.avg("last").over(w.rowsBetween(-49, 0)).cast("double"),
        F.try_divide(F.sum(F.col("last") * F.col("volume")).over(wv).cast("double"),
                     F.sum("volume").over(wv).cast("double")))
    assert_same_rows(got.collect(), plain.collect(), rel=1e-12)
