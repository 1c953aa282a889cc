"""Structured Streaming jobs.

Each job takes streaming DataFrames, a store and a :class:`~pulsekeep.streaming.schedule.Schedule`, and
returns the started query. The jobs do not use watermarks, because late data must never be dropped.
"""
