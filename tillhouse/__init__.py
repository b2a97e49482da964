"""A retail data warehouse on Apache Spark that builds tested gold tables from CSV deliveries and change feeds."""

__version__ = "0.1.0"
