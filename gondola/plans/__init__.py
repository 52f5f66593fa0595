"""Composed jobs: period families, report tables and the daily load and publish jobs."""
