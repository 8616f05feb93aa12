"""The impact of bad weather on airports, routes, carriers and aircraft."""
