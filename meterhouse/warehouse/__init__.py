"""Build a star schema from Silver: the staging load, model definitions, model builds and data tests."""
