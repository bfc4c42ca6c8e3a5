"""Readers for the bronze (raw) tables."""

from ridemart.sources.bronze import BRONZE_TABLES, read_bronze, read_bronze_tables

__all__ = ["BRONZE_TABLES", "read_bronze", "read_bronze_tables"]
