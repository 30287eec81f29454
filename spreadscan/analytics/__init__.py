"""Market analytics implemented as DataFrame transformations."""
