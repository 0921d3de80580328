"""DataFrame-to-DataFrame operators: features, profiling, segmentation, scoring."""
