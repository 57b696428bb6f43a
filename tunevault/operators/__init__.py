"""Table-in, table-out operators over the catalog."""
