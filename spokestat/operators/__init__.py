"""DataFrame-to-DataFrame operators over trip, station and prediction tables."""
