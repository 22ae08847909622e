"""DataFrame → DataFrame building blocks of the report and its analytics."""
