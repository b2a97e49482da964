"""Machine learning models on warehouse data. Predictive models train only on data before a cutoff date."""
