"""Ingestion from paginated sources into the raw table: planning, scanning, validation and progress tracking."""
