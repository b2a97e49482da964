"""The silver layer: one current row per source key, kept up to date from the change feeds."""
