"""The business and gold layers: the wide table, the five SCD Type 2 dimensions and the fact tables."""
