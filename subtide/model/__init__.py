"""DataFrame transforms for the warehouse layers: customer feed, staging, star schema and BI marts."""
