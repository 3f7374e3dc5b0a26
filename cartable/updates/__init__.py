"""Incremental updates between full refreshes: index file deliveries and the record-level change feed."""
