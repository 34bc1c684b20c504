"""Reading, parsing, storing and upserting tables."""
