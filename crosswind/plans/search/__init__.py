"""Airport search from user input."""
