"""DataFrame operators: deduplication, arrival order, reports, sequences, ordering and joins."""
