"""DataFrame jobs over the store and captured documents."""
