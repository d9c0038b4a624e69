"""DataFrame-to-DataFrame steps: feedback rows, splits, dedup, capture parsing,
metrics, drift tests, TF-IDF features, the classifier and bounded broadcasts."""
