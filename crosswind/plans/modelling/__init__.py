"""Machine learning models of flight delay."""
