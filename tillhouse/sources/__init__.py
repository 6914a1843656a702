"""Data sources and sinks: input schemas, warehouse layers and shared scratch storage."""
