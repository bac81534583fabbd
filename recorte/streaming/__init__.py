"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes a streaming DataFrame and a dedicated folder for its output and checkpoints. It provides `start()`, which
accepts any trigger, `catch_up()`, which processes all available data and stops, and `result()`. All jobs have
exactly-once semantics: they recover from a stop or crash at any point without losing or duplicating data.
"""
