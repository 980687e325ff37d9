"""Connectors: table snapshots and streams, order topics, the item catalog, and sinks."""
