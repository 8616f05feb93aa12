"""Individual steps of the monthly job and the airport search, for debugging unexpected results."""
