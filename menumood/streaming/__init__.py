"""Structured Streaming jobs that incrementally update tables as sales and posts arrive.

Each ``start_...`` function returns the running query. Its checkpoint is stored under the output
directory, so restarting with the same directory resumes without losing or duplicating rows.
Late-arriving rows always count toward their event date, so no watermarks are used.
"""
