"""DataFrame transformations that return their results rather than write to an output path."""
