"""Reading and writing tables: scans, file and database sources, sinks."""
