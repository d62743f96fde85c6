"""DataFrame-to-DataFrame transformations: ingest steps, reports, series, checks."""
