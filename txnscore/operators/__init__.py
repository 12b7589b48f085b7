"""DataFrame-to-DataFrame building blocks: validation, projection, splits,
de-duplication, joins and reports. Each takes column names as arguments; the
transfer schema only supplies defaults."""
