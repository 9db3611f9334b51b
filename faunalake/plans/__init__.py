"""Extractions, staging views and reports, each declared as a DataFrame."""
