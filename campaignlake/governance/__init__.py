"""Audit trail, run metrics, table history, lineage and privacy-safe publishing."""
