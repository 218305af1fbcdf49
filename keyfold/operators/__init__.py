"""DataFrame operators: extraction with quarantine, keyed aggregates, ranking, sketches, user functions."""
