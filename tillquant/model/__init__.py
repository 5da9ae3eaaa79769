"""The purchase model: feature encoding, gradient-boosted trees, request scoring and the model registry."""
