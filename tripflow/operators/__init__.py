"""DataFrame transformations: curation steps and skew-resistant building blocks for other jobs."""
