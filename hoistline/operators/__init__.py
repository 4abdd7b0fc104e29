"""DataFrame operators: relational, cleaning, profiling, ordering, windows,
text, vectors, scaling and models."""
