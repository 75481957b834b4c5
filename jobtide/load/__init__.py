"""Load flat postings into the four stored tables and maintain those tables."""
