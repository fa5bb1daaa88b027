"""DataFrame-to-DataFrame transformations. Operators take no paths and write no output."""
