"""DataFrame-to-DataFrame transforms: bronze, silver, the star schema and reports."""
