"""Structured Streaming jobs that update tables as files and bronze rows arrive.

Each ``start_*`` function returns its running query. By default, the query processes all available
data and stops; with a trigger interval such as ``every="1 minute"`` it keeps running. When
restarted on the same warehouse, it resumes from its checkpoint without losing or duplicating rows.
"""
