"""Batch jobs. Each takes its sources, sinks and settings as arguments."""
