"""Sales warehouse on Spark: raw extracts to bronze, a star schema in silver, revenue marts
in gold, with data-quality checks and streaming ingestion."""
