"""Plans: reports over the input tables and path-to-path jobs."""
