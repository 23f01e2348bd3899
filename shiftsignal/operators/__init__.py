"""DataFrame transformations. Each takes data for all clients and processes them independently."""
