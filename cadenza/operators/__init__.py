"""DataFrame-to-DataFrame building blocks of the catalog and recommender jobs."""
