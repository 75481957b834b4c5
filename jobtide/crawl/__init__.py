"""Transform raw list and detail pages into classified postings."""
