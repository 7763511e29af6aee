"""seriesflow: price and sales time-series analytics as Spark DataFrame jobs.

The package turns raw market and retail tables into current bars, trading
signals, backtests, forecasts and next-close predictions for many series at
once.  Every series is identified by a key column (``symbol``, ``channel`` or
``store_id``) and every per-series computation is a window or grouped
operation partitioned by that key.

Layout:

* ``sources``   - declared schemas, raw-table readers and merges into the
  current-state tables (bars, orders, trades, signals, wide downloads).
* ``functions`` - reusable column expressions (NaN handling, UTC dates,
  money rounding, symbol spelling).
* ``operators`` - DataFrame -> DataFrame building blocks: indicators,
  strategies, backtests, calendars, forecasting and boosted trees.
* ``plans``     - end-to-end jobs that read a data folder and return (and,
  where the job calls for it, write) result tables.
* ``streaming`` - Structured Streaming versions of the merge and rollup jobs.
"""

__version__ = "0.1.0"
