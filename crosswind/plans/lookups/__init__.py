"""The station map, the airport list and the aircraft lookup."""
