"""Column-level building blocks: GeoJSON parsing, geodesy, tiles and text parsing."""
