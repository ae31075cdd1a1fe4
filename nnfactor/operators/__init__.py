"""DataFrame operators: rating triplets, factor tables, metrics and the Arrow sweep kernel."""
