"""Spark jobs that build a warehouse and reports from a crawled REST catalogue of creatures."""
