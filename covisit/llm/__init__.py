"""Training-data operators: cleaning, deduplication, search and packing of text corpora."""
