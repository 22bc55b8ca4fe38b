"""Continuous versions of the report ingestion and the room-service request log."""
