"""Warehouse-level operations: config validation, updates and lineage."""
