"""Variants of the monthly job and its validation reports."""
