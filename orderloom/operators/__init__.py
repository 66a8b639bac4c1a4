"""DataFrame transformations used to compose plans, jobs and reports."""
