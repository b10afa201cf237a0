"""DataFrame transforms, grouped by the entity they work on."""
