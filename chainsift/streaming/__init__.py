"""Structured Streaming jobs.

Each ``start_`` function takes a stream and a store and returns the running query. By default it
processes the available data and stops; with ``trigger=LIVE_TRIGGER`` it keeps running. Every job
checkpoints to the store, and its result is independent of restarts and micro-batch boundaries.
"""
