"""Reading, typing and storing the marketplace tables."""
