"""Data sources and sinks: source tables, the topic, output tables and scratch space."""
