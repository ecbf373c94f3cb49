"""Writers for partitioned datasets in several formats and for tables that support merges."""
