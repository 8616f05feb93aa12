"""Weather analysis: scoring rules, airport climate and bad-weather spells."""
