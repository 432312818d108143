"""Data sources and sinks: the warehouse, CSV deliveries, databases and scratch storage."""
