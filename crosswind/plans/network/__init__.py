"""Delay propagation across aircraft rotations and routes."""
