"""DataFrame-to-DataFrame transformations. Operators do not handle paths or write tables."""
