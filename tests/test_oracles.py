"""Each job against its DuckDB reference query, on the sf0.01 and the dirty tables."""

import os

import pytest

from compare import duckdb_frame, mismatches
from seriesflow.plans import backtests, bars, predictions, sales, strategy_reports, track_records
from seriesflow.sources import bars as bar_sources
from seriesflow.sources import consolidated, orders, signal_feed, trades

# name: (job, reference SQL, result key)
CASES = {
    "vendor_bars_upsert": (bar_sources.vendor_bars_upsert, bar_sources.VENDOR_BARS_UPSERT_SQL, ["symbol", "ts"]),
    "bars_by_period": (bar_sources.bars_by_period_job, bar_sources.BARS_BY_PERIOD_SQL, ["symbol", "ts"]),
    "bars_since": (bar_sources.bars_since_job, bar_sources.BARS_SINCE_SQL, ["symbol", "ts"]),
    "drop_missing_price": (bars.drop_missing_price_job, bars.DROP_MISSING_PRICE_SQL, ["symbol", "ts"]),
    "drop_incomplete_rows": (bars.drop_incomplete_rows_job, bars.DROP_INCOMPLETE_ROWS_SQL, ["symbol", "ts"]),
    "rolling_mean": (bars.rolling_mean_job, bars.ROLLING_MEAN_SQL, ["symbol", "ts"]),
    "rolling_std": (bars.rolling_std_job, bars.ROLLING_STD_SQL, ["symbol", "ts"]),
    "price_diff": (bars.price_diff_job, bars.PRICE_DIFF_SQL, ["symbol", "ts"]),
    "simple_return": (bars.simple_return_job, bars.SIMPLE_RETURN_SQL, ["symbol", "ts"]),
    "fill_prices": (bars.fill_prices_job, bars.FILL_PRICES_SQL, ["symbol", "ts"]),
    "future_days": (bars.future_days_job, bars.FUTURE_DAYS_SQL, ["symbol", "ds"]),
    "moving_average_signals": (bars.moving_average_signals_job, bars.MOVING_AVERAGE_SIGNALS_SQL, ["symbol", "ts"]),
    "bollinger_signals": (bars.bollinger_signals_job, bars.BOLLINGER_SIGNALS_SQL, ["symbol", "ts"]),
    "rsi_signals": (bars.rsi_signals_job, bars.RSI_SIGNALS_SQL, ["symbol", "ts"]),
    "backtest_equity": (bars.backtest_equity_job, bars.BACKTEST_EQUITY_SQL, ["symbol", "ts"]),
    "invalid_bars_quarantine": (bars.invalid_bars_quarantine, bars.INVALID_BARS_QUARANTINE_SQL, ["symbol", "ts"]),
    "bar_quality_report": (bars.bar_quality_report, bars.BAR_QUALITY_REPORT_SQL, ["symbol"]),
    "symbol_spelling_report": (bars.symbol_spelling_report, bars.SYMBOL_SPELLING_REPORT_SQL, ["source", "spelling"]),
    "usable_series": (bars.usable_series_job, bars.USABLE_SERIES_SQL, ["symbol"]),
    "sales_orders_merge": (orders.sales_orders_merge, orders.SALES_ORDERS_MERGE_SQL, ["order_id"]),
    "monthly_sales": (sales.monthly_sales_job, sales.MONTHLY_SALES_SQL, ["channel", "ds"]),
    "channel_daily_sales": (sales.channel_daily_sales_job, sales.CHANNEL_DAILY_SALES_SQL, ["channel", "ds"]),
    "store_monthly_sales": (sales.store_monthly_sales_job, sales.STORE_MONTHLY_SALES_SQL, ["store_id", "ds"]),
    "future_month_ends": (sales.future_month_ends_job, sales.FUTURE_MONTH_ENDS_SQL, ["channel", "ds"]),
    "trades_to_daily_bars": (trades.trades_to_daily_bars, trades.TRADES_TO_DAILY_BARS_SQL, ["symbol", "ts"]),
    "trade_print_quarantine": (trades.trade_print_quarantine, trades.TRADE_PRINT_QUARANTINE_SQL, ["trade_id"]),
    "late_trade_report": (trades.late_trade_report, trades.LATE_TRADE_REPORT_SQL, ["ts"]),
    "latest_signals": (signal_feed.latest_signals_job, signal_feed.LATEST_SIGNALS_SQL, ["strategy", "symbol", "ts"]),
    "ma_backtest_stats": (backtests.ma_backtest_stats, backtests.MA_BACKTEST_STATS_SQL, ["symbol"]),
    "run_strategy_backtest": (backtests.run_strategy_backtest, backtests.RUN_STRATEGY_BACKTEST_SQL, ["symbol", "ts"]),
    "backtest_stats": (backtests.backtest_stats_job, backtests.BACKTEST_STATS_SQL, ["symbol"]),
    "cross_symbol_equity": (backtests.cross_symbol_equity, backtests.CROSS_SYMBOL_EQUITY_SQL, ["ts"]),
    "top_symbols_by_return": (backtests.top_symbols_by_return, backtests.TOP_SYMBOLS_BY_RETURN_SQL, ["rank"]),
    "trade_bars_ma_stats": (backtests.trade_bars_ma_stats, backtests.TRADE_BARS_MA_STATS_SQL, ["symbol"]),
    "external_signal_backtest": (backtests.external_signal_backtest, backtests.EXTERNAL_SIGNAL_BACKTEST_SQL,
                                 ["symbol", "ts"]),
    "signal_agreement": (backtests.signal_agreement, backtests.SIGNAL_AGREEMENT_SQL, ["symbol", "ts"]),
    "strategy_comparison": (backtests.strategy_comparison, backtests.STRATEGY_COMPARISON_SQL, ["symbol"]),
    "multi_period_backtest": (backtests.multi_period_backtest, backtests.MULTI_PERIOD_BACKTEST_SQL,
                              ["symbol", "period"]),
    "parameter_grid_backtest": (backtests.parameter_grid_backtest, backtests.PARAMETER_GRID_BACKTEST_SQL,
                                ["symbol", "short_window", "long_window"]),
    "monthly_sales_revisions": (sales.monthly_sales_revisions, sales.MONTHLY_SALES_REVISIONS_SQL, ["channel", "ds"]),
    "strategy_drawdown": (strategy_reports.strategy_drawdown, strategy_reports.STRATEGY_DRAWDOWN_SQL,
                          ["symbol", "strategy"]),
    "strategy_trade_log": (strategy_reports.strategy_trade_log, strategy_reports.STRATEGY_TRADE_LOG_SQL,
                           ["symbol", "strategy", "entry_ts"]),
    "strategy_fill_costs": (strategy_reports.strategy_fill_costs, strategy_reports.STRATEGY_FILL_COSTS_SQL,
                            ["symbol", "ts"]),
    "walk_forward_backtest": (strategy_reports.walk_forward_backtest, strategy_reports.WALK_FORWARD_BACKTEST_SQL,
                              ["symbol", "year"]),
    "rolling_backtest_windows": (track_records.rolling_backtest_windows, track_records.ROLLING_BACKTEST_WINDOWS_SQL,
                                 ["symbol", "window_end"]),
    "portfolio_backtest": (track_records.portfolio_backtest, track_records.PORTFOLIO_BACKTEST_SQL, ["ts"]),
    "external_signal_hindsight": (track_records.external_signal_hindsight, track_records.EXTERNAL_SIGNAL_HINDSIGHT_SQL,
                                  ["strategy", "symbol"]),
    "consolidated_daily_bars": (consolidated.consolidated_daily_bars, consolidated.CONSOLIDATED_DAILY_BARS_SQL,
                                ["symbol", "ts"]),
    "next_close_features": (predictions.next_close_features, predictions.NEXT_CLOSE_FEATURES_SQL, ["symbol", "ts"]),
    "naive_next_close_rmse": (predictions.naive_next_close_rmse, predictions.NAIVE_NEXT_CLOSE_RMSE_SQL, ["symbol"]),
}
# Rounded money may differ by one cent on an exact half.
CENT = {"ma_backtest_stats", "backtest_stats", "top_symbols_by_return", "trade_bars_ma_stats",
        "strategy_comparison", "multi_period_backtest", "strategy_drawdown", "rolling_backtest_windows"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, folder, name):
    job, sql, key = CASES[name]
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    expected = duckdb_frame(data_dir, sql)
    problems = mismatches(job(spark, data_dir), expected, key, rel=1e-6,
                          money=0.0100001 if name in CENT else 1e-9)
    assert not problems, "\n".join(problems)
