"""End-to-end jobs over the flight and feed datasets."""
