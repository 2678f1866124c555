"""End-to-end jobs: one function of (spark, tables folder) per published query."""
