"""Column-expression helpers: parsing, clipping, distances, hashing and rounding."""
