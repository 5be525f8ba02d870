"""Readers and writers for tables, the warehouse, object stores, CSV deliveries and snapshots."""
