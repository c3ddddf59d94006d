"""Queries on the unit and facility views, with filtering, sorting and pagination."""
