"""Reports, exports and incremental loaders built from the operators."""
