"""Analytics reports at the fleet, unit and feed level."""
