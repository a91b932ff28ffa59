"""DataFrame transformations used to compose jobs."""
