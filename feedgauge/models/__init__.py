"""Recursive NumPy models for a single aggregated time series. Spark builds the series and fits them in parallel."""
