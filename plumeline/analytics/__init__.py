"""Reports on top of the star schema."""
