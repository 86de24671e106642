"""Climate analyses. Each takes ``daily_df``: one row per city and date, as returned by ``latest_daily_records``.

A city has at most one row per calendar day, so per-city windows and collected arrays are bounded in size.
"""
