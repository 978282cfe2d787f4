"""Jobs: the load and statistics jobs and the named queries over a table folder."""
