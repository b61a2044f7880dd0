"""Structured Streaming jobs.

Every `start_*` function returns its running query and checkpoints its progress, so a restart neither loses nor
duplicates data. With a trigger `interval` such as "1 second", the query runs continuously. Without one, it processes
the available data and stops.
"""
