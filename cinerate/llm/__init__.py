"""Training-data jobs: deduplication, search, tokenising, filtering and packing of texts and vectors."""
