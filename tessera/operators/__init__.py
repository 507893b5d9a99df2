"""DataFrame operators: matrices, labels, components, distances, links and events."""
