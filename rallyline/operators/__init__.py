"""DataFrame transformations that do not read tables or publish output."""
