"""DataFrame-to-DataFrame steps of the vintage analysis."""
