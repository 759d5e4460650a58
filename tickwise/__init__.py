"""tickwise: PySpark jobs for market time series across many coins.

Loads landed API responses into raw daily tables, builds daily indicators,
tests them, keeps a type-2 change history, forecasts prices, raises alerts
and maintains hourly bars from an intraday tick feed. See ``tickwise.plans.queries``
for the named queries and ``tickwise.plans.jobs`` for the writing jobs.
"""

__version__ = "0.1.0"
