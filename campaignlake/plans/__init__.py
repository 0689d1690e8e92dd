"""Batch jobs: bronze, silver, gold, the daily pipeline that orchestrates them, and weekly maintenance."""
