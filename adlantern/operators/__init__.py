"""DataFrame operators: anchored deduplication, attribution and reports."""
