"""The warehouse, sales analytics, station ingestion and weather analytics, as DataFrame plans."""
