"""Time-series and cross-sectional reports on the silver table."""
