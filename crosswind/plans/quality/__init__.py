"""Data quality issues in the inputs and their impact on the results."""
