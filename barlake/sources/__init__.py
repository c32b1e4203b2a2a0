"""Data sources and sinks: tables, month files, the price service and the replica."""
