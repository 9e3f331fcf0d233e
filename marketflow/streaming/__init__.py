"""Structured Streaming jobs that consume live inputs and incrementally update stored outputs.

State that is one small row per key lives in Spark's state store. State that grows over time (late
records are never dropped) or depends on record order within a hot key is persisted in tables, and
each micro-batch runs the same slice-based operators as the batch jobs.
"""
