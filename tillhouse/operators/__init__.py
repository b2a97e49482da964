"""Generic DataFrame operators with no retail-specific logic. Keys, columns and timestamps are parameters."""
