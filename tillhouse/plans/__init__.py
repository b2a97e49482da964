"""Retail warehouse pipelines: raw loads, silver merges, the wide table, gold tables and the daily job."""
