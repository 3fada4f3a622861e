"""DataFrame transformations for preprocessing, feature extraction, clustering and evaluation."""
