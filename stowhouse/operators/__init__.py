"""DataFrame-to-DataFrame transformations. None of them accesses the catalog."""
