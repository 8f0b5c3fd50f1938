"""DataFrame -> DataFrame building blocks, usable on tables and (where noted) streams."""
