"""Write API responses to landing folders and ingest the landed files into bronze."""
