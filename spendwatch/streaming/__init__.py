"""Jobs that process feed files or stored rows as they arrive."""
