"""Forecasts from historical data. All take ``days``: one row per city and day, as from ``latest_daily_records``."""
