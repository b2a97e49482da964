"""The daily job, which processes changes from the landing zone through every layer to gold."""
