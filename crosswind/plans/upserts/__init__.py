"""Upserts of late-arriving and corrected data into stored tables."""
