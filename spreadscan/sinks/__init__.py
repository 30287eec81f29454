"""Writers for tables, CSV files, topics and downstream destinations."""
