"""Typed data model for facilities, units and daily readings, and the jobs that build it from raw rows."""
