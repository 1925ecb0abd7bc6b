"""Composed jobs: the model, report pages, refresh and audit runs."""
