"""End-to-end pipelines: ingest, institution dimension, cleaning and publication."""
