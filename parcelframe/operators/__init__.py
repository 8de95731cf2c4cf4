"""DataFrame -> DataFrame operators.  Each returns a lazy plan."""
