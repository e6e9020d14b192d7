"""End-to-end jobs: model fitting, prediction, forecasting, backtests, ingestion."""
