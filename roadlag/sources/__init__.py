"""Readers that parse raw files into typed rows: schedules, road extracts, feed snapshots and map-matching responses.

Each format has a `read_...` function that loads a folder as one row per file, and parsers that take
those rows. Files archived in a table are passed directly to the parsers.
"""
