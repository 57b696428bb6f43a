"""Reading and writing catalog tables and media folders."""
