"""Identity resolution: finding customer accounts that belong to the same person."""
