"""The raw layer: the initial load of typed tables from CSV deliveries."""
