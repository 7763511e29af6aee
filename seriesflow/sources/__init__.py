"""Raw-table readers, declared schemas and merges into current-state tables."""
