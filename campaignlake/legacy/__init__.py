"""Ingestion from the legacy CRM database, and the reconciliation needed to decommission it."""
