"""Column-level helpers: null-safe joins, strict number parsing, time math."""
