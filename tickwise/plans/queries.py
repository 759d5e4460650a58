"""Named queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each one reads the
stored tables it needs from ``data_dir`` with declared schemas and composes
operators from :mod:`tickwise.operators`; nothing is collected. Jobs that
write tables live in :mod:`tickwise.plans.jobs` and reuse the same operators.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import bars
from tickwise.operators import indicators as ind
from tickwise.sources.tables import coin_filter, read_table, stage_market as _stage_market, stage_ohlc as _stage_ohlc


def _market(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_daily")


def _ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ohlc")


# --- staging and daily reductions -------------------------------------------------


def stage_market(spark: SparkSession, data_dir: str, coin: str = "ALL") -> DataFrame:
    """The raw market table's six columns, optionally for one coin."""
    return _stage_market(_market(spark, data_dir), coin)


def stage_ohlc(spark: SparkSession, data_dir: str, coin: str = "ALL") -> DataFrame:
    """The raw candle table's seven columns, optionally for one coin."""
    return _stage_ohlc(_ohlc(spark, data_dir), coin)


def latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's latest market row per day."""
    return bars.latest_per_day(_market(spark, data_dir)).select(*bars.MARKET_COLUMNS)


def rank_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candle with its position from both ends of its day."""
    return bars.rank_candles(_ohlc(spark, data_dir)).select(*bars.CANDLE_COLUMNS, "rn_first", "rn_last")


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily candle per coin and day."""
    return bars.daily_ohlc(_ohlc(spark, data_dir))


def join_market_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market rows with their daily candle, keeping days without one."""
    return bars.join_market_ohlc(_market(spark, data_dir), _ohlc(spark, data_dir), "left")


def join_market_ohlc_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market rows that have a daily candle, with both sets of values."""
    return bars.join_market_ohlc(_market(spark, data_dir), _ohlc(spark, data_dir), "inner")


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars of every tick poll, one row per poll and hour."""
    ticks = read_table(spark, data_dir, "market_ticks")
    return bars.hourly_bars(ticks, run="poll_id").select(
        "poll_id", "coin_id", "hour_ts", "timestamp", "price", "market_cap", "volume", "date"
    )


# --- indicators -------------------------------------------------------------------


def _daily(spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    return ind.daily_rows(_market(spark, data_dir), _ohlc(spark, data_dir), how)


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily indicator table (left join of market days and candles)."""
    return ind.indicators(_market(spark, data_dir), _ohlc(spark, data_dir), "left")


def indicators_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator table over days present in both raw tables."""
    return ind.indicators(_market(spark, data_dir), _ohlc(spark, data_dir), "inner")


def moving_average_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row trailing mean price per coin."""
    return _daily(spark, data_dir).select("coin_id", "date", "price", ind.moving_average(7).alias("avg_price_7d"))


def moving_average_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-row trailing mean price per coin."""
    return _daily(spark, data_dir).select("coin_id", "date", "price", ind.moving_average(30).alias("avg_price_30d"))


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous price and one-row return per coin and day."""
    return ind.add_daily_return(_daily(spark, data_dir)).select(
        "coin_id", "date", "price", "prev_price", "daily_return_pct"
    )


def gains_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's non-negative gain and loss against the previous day."""
    return ind.add_gains_losses(_daily(spark, data_dir)).select("coin_id", "date", "price", "gain", "loss")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-row relative strength index per coin and day."""
    return ind.add_rsi(_daily(spark, data_dir)).select("coin_id", "date", "price", "rsi_strength_14d")


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row price change per coin and day."""
    return _daily(spark, data_dir).select("coin_id", "date", "price", ind.momentum(7).alias("price_momentum_7d"))


def period_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row return per coin and day, as a fraction."""
    return _daily(spark, data_dir).select(
        "coin_id", "date", "price", ind.period_return(7).alias("price_return_7d_pct")
    )


def intraday_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily high-low range relative to the open."""
    from tickwise.functions.columns import intraday_range as range_expr

    return _daily(spark, data_dir).select(
        "coin_id", "date", "open", "high", "low", range_expr().alias("intraday_range_pct")
    )


def chart_series(
    spark: SparkSession,
    data_dir: str,
    coins: list[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Price, moving-average, RSI and candle series for chosen coins and an inclusive date range."""
    table = indicators(spark, data_dir)
    cond = coin_filter(coins)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end).cast("date"))
    return table.where(cond).select(
        "coin_id", "date", "price", "avg_price_7d", "avg_price_30d", "rsi_strength_14d", "open", "high", "low", "close"
    )


def preview_indicators(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` indicator rows in key order: the manual spot check (a top-k, so the limit is the feature)."""
    return indicators(spark, data_dir).orderBy("coin_id", "date").limit(n)


# --- alerts -----------------------------------------------------------------------


class EmptyInputError(RuntimeError):
    """Raised when a job finds nothing to work on and must stop instead of writing nothing."""


def alert_inputs(spark: SparkSession, data_dir: str, coins: list[str] | None = None) -> DataFrame:
    """The six indicator columns the alert rules read; fails when no row qualifies."""
    from tickwise.operators.alerts import alert_inputs as select_inputs

    # Every market row with a date has an indicator row, so the raw table tells whether there are any.
    market = stage_market(spark, data_dir).where(F.col("date").isNotNull())
    if (market if coins is None else market.where(F.col("coin_id").isin(coins))).isEmpty():
        raise EmptyInputError("no indicator rows to score")
    return select_inputs(indicators(spark, data_dir), coins)


def _rule(spark: SparkSession, data_dir: str, rule: str, coins: list[str] | None) -> DataFrame:
    from tickwise.operators.alerts import alert_inputs as select_inputs
    from tickwise.operators.alerts import apply_rules

    return apply_rules(select_inputs(indicators(spark, data_dir), coins), [rule])


def alert_rsi_overbought(spark: SparkSession, data_dir: str, coins: list[str] | None = None) -> DataFrame:
    """Days whose RSI is above 70."""
    return _rule(spark, data_dir, "RSI_OVERBOUGHT", coins)


def alert_rsi_oversold(spark: SparkSession, data_dir: str, coins: list[str] | None = None) -> DataFrame:
    """Days whose RSI is below 30."""
    return _rule(spark, data_dir, "RSI_OVERSOLD", coins)


def alert_bullish(spark: SparkSession, data_dir: str, coins: list[str] | None = None) -> DataFrame:
    """Days whose 7-row mean price is above the 30-row mean."""
    return _rule(spark, data_dir, "BULLISH_TREND", coins)


def alert_bearish(spark: SparkSession, data_dir: str, coins: list[str] | None = None) -> DataFrame:
    """Days whose 7-row mean price is below the 30-row mean."""
    return _rule(spark, data_dir, "BEARISH_TREND", coins)


def alert_volatility(spark: SparkSession, data_dir: str, coins: list[str] | None = None) -> DataFrame:
    """Days whose intraday range exceeds 5% of the open."""
    return _rule(spark, data_dir, "HIGH_VOLATILITY", coins)


def alerts(spark: SparkSession, data_dir: str, coins: list[str] | None = None, run_ts=None) -> DataFrame:
    """All five rules over every coin and day, stamped with the run time (fails on empty input)."""
    from tickwise.functions.columns import stamp_run, utc_now
    from tickwise.operators.alerts import apply_rules, stamp_alerts

    inputs = alert_inputs(spark, data_dir, coins)
    return stamp_alerts(apply_rules(inputs), stamp_run(run_ts or utc_now()))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alerts merged into episodes with start, end and peak."""
    from tickwise.operators.alerts import alert_episodes as episodes
    from tickwise.operators.alerts import alert_inputs as select_inputs

    return episodes(select_inputs(indicators(spark, data_dir)))


def ma_crossovers(spark: SparkSession, data_dir: str, coins: list[str] | None = None) -> DataFrame:
    """Trend alerts only on the days the 7-row mean crosses the 30-row mean."""
    from tickwise.operators.alerts import alert_inputs as select_inputs
    from tickwise.operators.alerts import ma_crossovers as crossings

    return crossings(select_inputs(indicators(spark, data_dir), coins))


# --- data tests -------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str, column: str = "date") -> DataFrame:
    """Indicator rows whose ``column`` is null."""
    from tickwise.operators.quality import check_not_null as test

    return test(indicators(spark, data_dir), column)


def check_price_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows whose price is null or NaN."""
    return check_not_null(spark, data_dir, "price")


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coin and date pairs occurring more than once in the indicator table."""
    from tickwise.operators.quality import check_unique_key as test

    return test(indicators(spark, data_dir))


def check_unique_column(spark: SparkSession, data_dir: str, column: str = "date") -> DataFrame:
    """Non-null values of ``column`` occurring more than once in the indicator table."""
    from tickwise.operators.quality import check_unique_column as test

    return test(indicators(spark, data_dir), column)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the two live data tests on the indicator table; raises if one of them fails."""
    from tickwise.operators.quality import enforce, quality_report

    report = quality_report(indicators(spark, data_dir))
    enforce(report)
    return report


# --- logs and monitoring ----------------------------------------------------------


def alert_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and latest date per coin, type and level of the newest alert run."""
    from tickwise.operators import monitoring

    return monitoring.alert_monitor(read_table(spark, data_dir, "alert_runs"))


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that appeared, disappeared or changed between the two newest runs."""
    from tickwise.operators import monitoring

    return monitoring.alert_changes(read_table(spark, data_dir, "alert_runs"))


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's newest forecast run."""
    from tickwise.operators import monitoring

    return monitoring.latest_forecast(read_table(spark, data_dir, "forecast_runs"))


def forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual prices of forecast coins beside their newest forecast."""
    from tickwise.operators import monitoring

    return monitoring.forecast_overlay(read_table(spark, data_dir, "forecast_runs"), _market(spark, data_dir))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past forecasts scored against the prices that came true."""
    from tickwise.operators import monitoring

    return monitoring.forecast_errors(read_table(spark, data_dir, "forecast_runs"), _market(spark, data_dir))


def forecast_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast with an 80% interval scaled by how far earlier forecasts missed."""
    from tickwise.operators import monitoring

    return monitoring.calibrated_intervals(read_table(spark, data_dir, "forecast_runs"), _market(spark, data_dir))


def intraday_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per coin and hour out of the repeated hourly log."""
    from tickwise.operators import monitoring

    return monitoring.intraday_tracking(read_table(spark, data_dir, "market_hourly"))


def hourly_log_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each coin hour was appended to the hourly log, and how many copies differ."""
    from tickwise.operators import monitoring

    return monitoring.hourly_log_copies(read_table(spark, data_dir, "market_hourly"))


def raw_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw market keys loaded more than once, with their number of distinct versions."""
    from tickwise.operators import monitoring

    return monitoring.raw_key_conflicts(_market(spark, data_dir))


def market_ohlc_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin: market days, candle days and days with both."""
    from tickwise.operators import monitoring

    return monitoring.market_ohlc_coverage(_market(spark, data_dir), _ohlc(spark, data_dir))


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct points per coin and day of the tick feed."""
    from tickwise.operators import monitoring

    return monitoring.approx_distinct_ticks(read_table(spark, data_dir, "market_ticks"))


# --- landed payloads and loads ----------------------------------------------------


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_payloads")


def retain_last_n(spark: SparkSession, data_dir: str, table: str = "market_daily", n: int = 730) -> DataFrame:
    """Each coin's newest ``n`` rows of a raw table."""
    from tickwise.operators.ingest import retain_last_n as keep_newest

    rows = read_table(spark, data_dir, table)
    return keep_newest(rows, n).select(*rows.columns)


def ingest_market_daily(spark: SparkSession, data_dir: str, n: int = 730) -> DataFrame:
    """The raw market table after the daily load of the landed chart bodies."""
    from tickwise.operators.ingest import ingest_market_daily as load

    return load(_landed(spark, data_dir), _market(spark, data_dir), n).table


def ingest_ohlc(spark: SparkSession, data_dir: str, n: int = 730) -> DataFrame:
    """The raw candle table after the daily load of the landed candle bodies."""
    from tickwise.operators.ingest import ingest_ohlc as load

    return load(_landed(spark, data_dir), _ohlc(spark, data_dir), n).table


def ingest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars of each loaded one-day poll, as appended to the hourly log."""
    from tickwise.operators.ingest import hourly_runs

    return hourly_runs(_landed(spark, data_dir))[0]


def refresh_market_per_coin(spark: SparkSession, data_dir: str, n: int = 730) -> DataFrame:
    """The market table after replacing only the coins that loaded."""
    from tickwise.operators.bars import MARKET_COLUMNS
    from tickwise.operators.ingest import market_rows, replace_loaded_coins

    rows, _ = market_rows(_landed(spark, data_dir), n)
    return replace_loaded_coins(rows, _market(spark, data_dir), MARKET_COLUMNS)


def refresh_ohlc_per_coin(spark: SparkSession, data_dir: str, n: int = 730) -> DataFrame:
    """The candle table after replacing only the coins whose candles loaded."""
    from tickwise.operators.bars import CANDLE_COLUMNS
    from tickwise.operators.ingest import candle_rows, replace_loaded_coins

    rows, _ = candle_rows(_landed(spark, data_dir), n)
    return replace_loaded_coins(rows, _ohlc(spark, data_dir), CANDLE_COLUMNS)


# --- change history ---------------------------------------------------------------

#: Default snapshot time: the daily snapshot after the last stored load.
DEFAULT_SNAPSHOT_TS = _dt.datetime(2024, 12, 31, 2, 30)
#: Default instant for time travel over the market history.
DEFAULT_AS_OF = _dt.datetime(2024, 12, 25, 12, 0)
#: First cut of the replayed daily loads, and how many loads are replayed.
REPLAY_FIRST_CUT = _dt.datetime(2024, 12, 22, 2, 30)
REPLAY_LOADS = 10


def snapshot_market(spark: SparkSession, data_dir: str, snapshot_ts: _dt.datetime = DEFAULT_SNAPSHOT_TS) -> DataFrame:
    """The market history after merging the raw market table at ``snapshot_ts``."""
    from tickwise.operators import history

    return history.snapshot_market(read_table(spark, data_dir, "market_history"), _market(spark, data_dir), snapshot_ts)


def snapshot_ohlc(spark: SparkSession, data_dir: str, snapshot_ts: _dt.datetime = DEFAULT_SNAPSHOT_TS) -> DataFrame:
    """The candle history after merging the raw candle table at ``snapshot_ts``."""
    from tickwise.operators import history

    return history.snapshot_ohlc(read_table(spark, data_dir, "ohlc_history"), _ohlc(spark, data_dir), snapshot_ts)


def snapshot_hard_deletes(
    spark: SparkSession, data_dir: str, snapshot_ts: _dt.datetime = DEFAULT_SNAPSHOT_TS
) -> DataFrame:
    """Open market versions the next snapshot closes because their key left the raw table."""
    from tickwise.operators import history

    return history.hard_deletes(read_table(spark, data_dir, "market_history"), _market(spark, data_dir), snapshot_ts)


def history_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every open version of the market history."""
    from tickwise.operators import history

    return history.current(read_table(spark, data_dir, "market_history"))


def history_as_of(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The market rows as the history says they were at ``as_of``."""
    from tickwise.operators import history

    return history.as_of(read_table(spark, data_dir, "market_history"), as_of)


def history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value change recorded by the market history."""
    from tickwise.operators import history

    return history.changes(read_table(spark, data_dir, "market_history"))


def history_integrity(spark: SparkSession, data_dir: str, table: str = "market_history") -> DataFrame:
    """Keys of a stored history with several open, overlapping or empty versions."""
    from tickwise.operators import history

    return history.integrity(read_table(spark, data_dir, table))


def snapshot_replay(
    spark: SparkSession,
    data_dir: str,
    first_cut: _dt.datetime = REPLAY_FIRST_CUT,
    loads: int = REPLAY_LOADS,
    retention: int = 730,
) -> DataFrame:
    """Rebuild a market history from nothing as if daily loads cut from the raw table were merged in order."""
    from tickwise.operators import history

    return history.replay_history(_market(spark, data_dir), first_cut, loads, retention)


def snapshot_replay_by_merging(
    spark: SparkSession,
    data_dir: str,
    first_cut: _dt.datetime = REPLAY_FIRST_CUT,
    loads: int = REPLAY_LOADS,
    retention: int = 730,
) -> DataFrame:
    """The same history built by running the snapshot merge once per load.

    Each merge's result is checkpointed to the shared checkpoint folder so the
    plan of load ``k`` does not carry the lineage of the loads before it.
    """
    from tickwise import schemas
    from tickwise.operators import history
    from tickwise.session import checkpoint_dir

    checkpoint_dir(spark)
    market = _market(spark, data_dir)
    hist = spark.createDataFrame([], schemas.MARKET_HISTORY)
    for cut in history.replay_cuts(first_cut, loads):
        hist = history.snapshot_market(hist, history.replay_load(market, cut, retention), cut).checkpoint()
    return hist


# --- forecast ---------------------------------------------------------------------


def price_history(spark: SparkSession, data_dir: str, coins: list[str] | None = None) -> DataFrame:
    """The date-ordered daily price series of the listed coins, as the forecast reads it."""
    from tickwise.operators.forecast import price_history as series

    return series(indicators(spark, data_dir), coins)


def training_set(spark: SparkSession, data_dir: str, coins: list[str] | None = None) -> DataFrame:
    """Rows each coin's forecast is fitted on: non-null prices of coins with enough history."""
    from tickwise.operators.forecast import training_set as rows

    return rows(price_history(spark, data_dir, coins))


def forecast_dates(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """The calendar days each coin's forecast covers."""
    from tickwise.operators.forecast import forecast_dates as dates

    return dates(training_set(spark, data_dir), horizon)


def forecast(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None, horizon: int = 14) -> DataFrame:
    """Per-coin price predictions for the horizon with an 80% interval, stamped with the run time."""
    from tickwise.functions.columns import utc_now
    from tickwise.operators.forecast import forecast as predict

    return predict(training_set(spark, data_dir), run_ts or utc_now(), horizon)


# --- streaming --------------------------------------------------------------------


def _run_tick_stream(spark: SparkSession, data_dir: str, *outputs: str, forecast_runs: DataFrame | None = None) -> str:
    """Run the tick stream over the landed feed into a fresh state folder, with the named outputs only, and return it."""
    from tickwise.session import work_dir
    from tickwise.sources.tables import table_path
    from tickwise.streaming.ticks import run_tick_stream

    base = work_dir(spark, "tick-stream")
    run_tick_stream(spark, table_path(data_dir, "market_ticks"), f"{base}/state", f"{base}/checkpoint", outputs=outputs, forecast_runs=forecast_runs)
    return f"{base}/state"


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick point once, as first delivered, from the streaming job."""
    from tickwise.streaming.ticks import deduplicated_ticks

    return deduplicated_ticks(spark, _run_tick_stream(spark, data_dir))


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed hourly bars per coin from the streaming job, repeated ticks removed."""
    from tickwise.streaming.ticks import closed_hourly_bars

    return closed_hourly_bars(spark, _run_tick_stream(spark, data_dir, "bars"))


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's last known price from the streaming job."""
    from tickwise.streaming.ticks import latest_prices

    return latest_prices(spark, _run_tick_stream(spark, data_dir, "latest"))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """First deliveries that arrived more than two hours behind the feed (the stream's side output)."""
    from tickwise.streaming.ticks import late_ticks as late

    return late(spark, _run_tick_stream(spark, data_dir, "late"))


def stream_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's candle of the day from the streaming job, with the moment its range raised the volatility alert."""
    from tickwise.streaming.ticks import candles_of_the_day

    return candles_of_the_day(spark, _run_tick_stream(spark, data_dir, "candles"))


def stream_forecast_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live prices against the forecast: per coin and day, when the price first left the predicted interval."""
    from tickwise.streaming.ticks import interval_breaches

    runs = read_table(spark, data_dir, "forecast_runs")
    return interval_breaches(spark, _run_tick_stream(spark, data_dir, "breaches", forecast_runs=runs))


def stream_hourly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly job as a stream over the recorded polls: its log, marked with the run of every bar."""
    from tickwise.session import work_dir
    from tickwise.sources.tables import table_path
    from tickwise.streaming import polls

    base = work_dir(spark, "hourly-log")
    polls.run_recorded_polls(spark, table_path(data_dir, "recorded_requests"), f"{base}/log", f"{base}/checkpoint")
    return polls.hourly_log(spark, f"{base}/log")


# --- charts and forecasts of intraday points --------------------------------------


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwise.streaming.ticks import first_arrivals

    return first_arrivals(read_table(spark, data_dir, "market_ticks"), values=("price",))


def tick_chart(spark: SparkSession, data_dir: str, max_points: int = 500) -> DataFrame:
    """Intraday series thinned out for charts, with every day's high and low kept."""
    from tickwise.operators.intraday import chart_points

    return chart_points(_points(spark, data_dir), max_points)


def intraday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's price for the next 24 hours, from a line with a daily rhythm through all its intraday points."""
    from tickwise.operators.intraday import hourly_forecast

    return hourly_forecast(_points(spark, data_dir))


# --- end-to-end daily run ---------------------------------------------------------


def daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    snapshot_ts: _dt.datetime | None = None,
    run_ts: _dt.datetime | None = None,
) -> DataFrame:
    """Run the whole daily chain on the landed responses and return one row per stage.

    The raw tables and histories of ``data_dir`` seed a warehouse (by default
    a new folder under the shared checkpoint folder); the snapshot is taken at
    02:30 on the day of the latest landed request unless ``snapshot_ts`` is given.
    """
    from tickwise.functions.columns import utc_now
    from tickwise.plans.jobs import Warehouse
    from tickwise.plans.jobs import daily_run as run
    from tickwise.session import work_dir

    landed = _landed(spark, data_dir)
    if snapshot_ts is None:
        day = landed.agg(F.max(F.to_date("requested_at"))).first()[0]
        snapshot_ts = _dt.datetime.combine(day, _dt.time(2, 30))
    report = run(
        spark,
        landed,
        read_table(spark, data_dir, "market_history"),
        read_table(spark, data_dir, "ohlc_history"),
        Warehouse(warehouse or work_dir(spark, "daily-run")),
        snapshot_ts,
        run_ts or utc_now(),
        market=_market(spark, data_dir),
        ohlc=_ohlc(spark, data_dir),
    )
    return spark.createDataFrame(report.stages, "stage string, outcome string, rows bigint")


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and horizon day: forecasts scored, mean absolute error and interval hit rate."""
    from tickwise.operators import monitoring

    return monitoring.forecast_coverage(read_table(spark, data_dir, "forecast_runs"), _market(spark, data_dir))


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of missing hours in the hourly log, per coin."""
    from tickwise.operators import monitoring

    return monitoring.hourly_gaps(read_table(spark, data_dir, "market_hourly"))


# --- looking back -----------------------------------------------------------------


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alert type of the newest run: how prices moved in the seven rows after an alert, next to the usual move."""
    from tickwise.operators import evaluation

    return evaluation.alert_backtest(read_table(spark, data_dir, "alert_runs"), _market(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts refitted at six earlier dates per coin, scored against the prices that followed."""
    from tickwise.operators.forecast import backtest

    return backtest(training_set(spark, data_dir))


def indicator_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator values that were different when computed from the history as of each snapshot."""
    from tickwise.operators import evaluation

    histories = [read_table(spark, data_dir, name) for name in ("market_history", "ohlc_history")]
    return evaluation.indicator_drift(*histories, _market(spark, data_dir), _ohlc(spark, data_dir))


def refresh_indicators(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The indicator table kept up to date over all stored loads, with the time each row last changed."""
    from tickwise.plans import jobs
    from tickwise.session import work_dir

    histories = [read_table(spark, data_dir, name) for name in ("market_history", "ohlc_history")]
    target = jobs.Warehouse(warehouse or work_dir(spark, "refresh"))
    return jobs.refresh_indicators(spark, *histories, _market(spark, data_dir), _ohlc(spark, data_dir), DEFAULT_SNAPSHOT_TS, target, jobs.RunReport())


def market_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose price move, volume or range is abnormal for the coin itself."""
    from tickwise.operators import evaluation

    return evaluation.market_anomalies(_market(spark, data_dir), _ohlc(spark, data_dir))


# --- the market as a whole --------------------------------------------------------


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily market index weighted by market cap, with its breadth and concentration."""
    from tickwise.operators import market

    return market.market_index(_market(spark, data_dir))


def coin_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each coin the ten coins whose daily returns move most like its own."""
    from tickwise.operators import market

    return market.coin_peers(_market(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Daily ranges of the last 28 days, predicted by one model of all coins trained on the days before.

    The model is saved to ``model_path`` (by default a new folder under the shared checkpoint folder) and predicts from there.
    """
    from pyspark.ml import PipelineModel

    from tickwise.operators import market
    from tickwise.session import work_dir

    folder = work_dir(spark, "range-model")
    market.range_features(_daily(spark, data_dir)).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    last = features.where("actual IS NOT NULL").agg(F.max("date")).first()[0]
    if last is None:
        raise EmptyInputError("no daily ranges to learn from")
    tested = F.col("date") > F.lit(last - _dt.timedelta(days=market.TEST_DAYS))
    path = model_path or f"{folder}/model"
    market.fit_range_model(features.where(~tested)).save(path)
    return market.predict_ranges(PipelineModel.load(path), features.where(tested & F.col("actual").isNotNull()))


# --- recorded requests ------------------------------------------------------------


def api_landing(spark: SparkSession, data_dir: str, stop_on_failure: bool = False) -> DataFrame:
    """Lands every call of the recorded requests in a table of its own, and reads it back.

    Requests that were skipped or failed are written to ``not_loaded`` beside it; with ``stop_on_failure`` a failed one raises.
    """
    from tickwise.session import work_dir
    from tickwise.sources import recorded

    requests, folder = read_table(spark, data_dir, "recorded_requests"), work_dir(spark, "landing")
    recorded.land(requests).write.parquet(f"{folder}/landed")
    landed = spark.read.parquet(f"{folder}/landed")
    recorded.not_loaded(requests, landed).write.parquet(f"{folder}/not_loaded")
    if stop_on_failure:
        failed = spark.read.parquet(f"{folder}/not_loaded").where("outcome = 'failed'").first()
        if failed is not None:
            raise RuntimeError(f"request {failed['request_id']} ({failed['coin_id']}) ended on status {failed['final_status']}")
    return landed


def hourly_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed, doubled and failed runs of the hourly job per coin."""
    from tickwise.sources import recorded

    return recorded.hourly_run_audit(read_table(spark, data_dir, "recorded_requests"))


def backfill_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The market history rebuilt from the recorded daily runs, each load from its own responses alone."""
    from tickwise.plans import jobs
    from tickwise.session import work_dir

    target = jobs.Warehouse(warehouse or work_dir(spark, "backfill"))
    return jobs.backfill_history(spark, read_table(spark, data_dir, "recorded_requests"), target, jobs.RunReport())
