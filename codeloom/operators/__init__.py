"""DataFrame transformations that build, transport, clean up and audit the graph."""
