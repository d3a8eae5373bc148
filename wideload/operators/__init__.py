"""DataFrame-to-DataFrame steps; the stateless ones work on batches and streams alike."""
