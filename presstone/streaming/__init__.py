"""Structured Streaming versions of the jobs.

Each function starts a stream and returns its ``StreamingQuery``. By default the stream processes
all available data and then stops; with an ``interval`` it keeps running. Its checkpoint is stored
in the warehouse, so a restart resumes where it left off without losing or duplicating rows.
"""
