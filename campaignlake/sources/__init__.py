"""Readers for landed files, input tables, the control table and databases."""
