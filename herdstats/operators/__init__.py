"""DataFrame-to-DataFrame transformations, grouped by the kind of data they work on."""
