"""Audits of each layer's completeness, data quality and latency."""
