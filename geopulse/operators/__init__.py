"""DataFrame operators: cleaning, spatial join, rollups, series and profiles."""
