"""Table schemas, typed reads and new-path writes."""
