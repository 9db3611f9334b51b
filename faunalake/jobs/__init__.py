"""Batch jobs that store their results: crawl, ingest, load, publish and maintenance."""
