"""Analytics for demand, revenue, fleet movement and the zone network."""
