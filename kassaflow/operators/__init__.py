"""DataFrame-to-DataFrame operators: feed checks, normalisation, reports, statistics."""
