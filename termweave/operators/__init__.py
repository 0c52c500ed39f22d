"""DataFrame -> DataFrame building blocks: index, search, ranking and analytics."""
