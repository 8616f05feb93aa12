"""Queries that run the streaming jobs over recorded feeds."""
