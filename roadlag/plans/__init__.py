"""Batch jobs. Each reads `Warehouse` tables, applies operators, publishes output tables and returns its result.

Every job is safe to interrupt and rerun: table writes are atomic, and the table that marks work as
complete is written last.
"""
