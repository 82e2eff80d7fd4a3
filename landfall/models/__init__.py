"""Statistical models of arrivals, all fitted on aggregated cell counts rather than individual rows."""
