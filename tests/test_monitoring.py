"""Feed monitoring: approximate distinct points against the exact count."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickwise.functions.columns import epoch_to_date
from tickwise.operators import monitoring
from tickwise.sources.tables import read_table


def test_approx_distinct_within_five_percent(spark, data_root, odd_dir):
    for data_dir in (f"{data_root}/sf0.1", odd_dir):
        ticks = read_table(spark, data_dir, "market_ticks")
        approx = monitoring.approx_distinct_ticks(ticks)
        exact = ticks.groupBy("coin_id", epoch_to_date("timestamp").alias("date")).agg(
            F.countDistinct("timestamp").alias("exact")
        )
        joined = approx.join(exact, ["coin_id", "date"], "full").collect()
        assert joined and all(r.approx_points is not None and r.exact is not None for r in joined)
        assert all(abs(r.approx_points - r.exact) <= 0.05 * r.exact for r in joined)


def test_hourly_gaps_on_made_up_log(spark):
    import datetime as dt

    from tickwise import schemas

    # Made-up hourly bars: coin a has hours 0, 1, 4 and 5 (two hours missing), coin b is complete.
    def bar(coin, hour):
        ts = dt.datetime(2024, 1, 1, hour)
        return (ts, 0, 1.0, 1.0, 1.0, coin, ts.date())

    rows = [bar("a", h) for h in (0, 1, 4, 5, 5)] + [bar("b", h) for h in (0, 1, 2)]
    log = spark.createDataFrame(rows, schemas.MARKET_HOURLY)
    got = [tuple(r) for r in monitoring.hourly_gaps(log).collect()]
    assert got == [("a", dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 4), 2)]
