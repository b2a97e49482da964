"""Data quality audits that report invalid, late-arriving and dropped records in the warehouse."""
