"""Models fitted to the silver table: trends, effects, peers, forecasts and data quality."""
