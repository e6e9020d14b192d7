"""tidecast: demand analytics and forecasting on Spark DataFrames.

The library turns a feed of daily sales per store and item into a keyed daily
history, summarises and audits it, fits one trend-and-seasonality model per
series in parallel, forecasts with intervals, scores forecasts, and ingests new
CSV files in batch or as a stream.  Every operator is a function from Spark
DataFrames to a Spark DataFrame; Python runs on executors only for the
per-series model fit.
"""

__version__ = "0.1.0"

SERIES_KEYS = ("store", "item")
