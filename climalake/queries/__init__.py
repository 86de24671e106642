"""Predefined queries. Each is a function that takes ``(spark, archive_dir)`` and returns a DataFrame.

An archive is a folder of exported tables; see :mod:`climalake.sources.archive`. Queries for jobs
that write data run the job on a restored copy and return its output. Where a query has a SQL
equivalent, it is stored in the ``sql`` folder under the query's name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from climalake.queries import climate, forecasting, ingest, quality, silver, streaming

Query = Callable[[SparkSession, str], DataFrame]
