"""Job market analytics, implemented as DataFrame transformations."""
