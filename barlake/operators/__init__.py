"""DataFrame transformations for collection and bookkeeping. None modifies a stored table."""
