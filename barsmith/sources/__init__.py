"""Schemas, landed-table readers and the stored layers."""
