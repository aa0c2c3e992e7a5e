"""Structured Streaming versions of the load and report jobs.

Each `start_*` function takes a streaming DataFrame, an output path and a checkpoint directory, and returns the
running query. With a trigger `interval` such as "1 minute" it runs until stopped; otherwise it processes all
available data and stops. Restarting from the same checkpoint resumes without losing or duplicating rows.
"""
