"""A Spark data lake for daily weather: ingest, clean, aggregate, load and analyse."""

__version__ = "0.1.0"
