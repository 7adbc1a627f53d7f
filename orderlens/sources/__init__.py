"""Reading and writing tables, the request log, JSON documents and export sheets."""
