"""Models fitted to the results: weights, abilities, norms, clusters, factors and proposed segments."""
