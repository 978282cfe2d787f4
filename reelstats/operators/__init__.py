"""DataFrame-to-DataFrame operators over movies, ratings and tags."""
