"""Batch jobs that connect sources, operators and sinks. Each job is safe to rerun."""
