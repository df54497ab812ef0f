"""DataFrame transformations that build the trip fact table, dimensions and marts from raw records."""
