"""End-to-end jobs that chain operators and write to a data lake."""
