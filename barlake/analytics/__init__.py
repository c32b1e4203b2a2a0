"""Reports and indicators over bars: rollups, coverage, quality checks and price series."""
