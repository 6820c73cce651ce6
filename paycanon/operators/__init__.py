"""DataFrame-to-DataFrame transformations that do not publish any output.

Most are lazy. Grouped percentiles, FX revaluation and identity resolution eagerly materialize
intermediate tables in the cluster's shared scratch directory.
"""
