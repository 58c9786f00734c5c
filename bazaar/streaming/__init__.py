"""Structured Streaming jobs: continuous silver tables, CSV landing and monthly revenue.

Every job drains its source with ``trigger(availableNow=True)`` and keeps its
progress in a checkpoint folder, so stopping it at any point and starting it
again with the same checkpoint resumes without losing or repeating rows.
"""
