"""Training-data operators: search, deduplication, filtering, mixing, sharding and packing of documents."""
