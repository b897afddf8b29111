"""gridcast: time-series curation and multi-step forecasting on Spark.

The package turns raw 15-minute meter exports into regular hourly series,
joins covariates, repairs duplicate and missing hours, builds calendar,
holiday, cyclical and lag features, and trains, tunes, evaluates and
batch-scores chained regression models with time-ordered validation.

Subpackages
-----------
sources    readers and writers for the meter, covariate and calendar tables
functions  column expressions: wall-clock time, kWh parsing, calendar, metrics
operators  DataFrame -> DataFrame building blocks (grid repair, fills, lags, ...)
plans      end-to-end jobs that read a folder of tables and return a DataFrame
streaming  incremental and Structured Streaming ingestion of late readings
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
