"""Jobs: each reads a folder of bar tables and returns one result DataFrame."""
