"""DataFrame operators: history, summaries, data quality, stored forecasts and models."""
