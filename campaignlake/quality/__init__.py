"""Data-quality rules, the catalog that assigns them to feeds, and the reports built on them."""
