"""Data sources and sinks: schemas, exports, warehouse tables and scratch storage."""
