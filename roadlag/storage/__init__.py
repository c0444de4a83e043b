"""Storage for tables, exports and intermediate results."""
