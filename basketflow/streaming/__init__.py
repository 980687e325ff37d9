"""Structured Streaming jobs: ingest, validation, fulfilment and stateful operators."""
