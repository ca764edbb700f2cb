"""Writers for files, tables, message topics, databases and user-supplied targets."""
