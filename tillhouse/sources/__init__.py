"""Data I/O: schema definitions, CSV deliveries, persisted tables and scratch storage."""
