"""Claims business logic as DataFrame transformations."""
