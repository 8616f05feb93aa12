"""Ingestion of flight archives and weather station files."""
