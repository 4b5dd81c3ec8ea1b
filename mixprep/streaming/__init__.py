"""Structured Streaming jobs that incrementally update stored results as the feeds arrive.

Each ``keep_*`` function connects streaming DataFrames to an output folder and returns a
``StreamJob``. Each ``stream_*`` function replays the stored input tables through such a job and
returns its result.
"""
