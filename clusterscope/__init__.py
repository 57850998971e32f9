"""clusterscope: cluster analysis of labelled network-connection records on Spark.

The library ingests connection records (typed tables or raw CSV feeds), profiles
labels and categories, turns mixed numeric and categorical columns into
standardised feature vectors, fits and refines K-means models, scores
clusterings by mean distance to centroid and by label entropy, exports the
assignments and projects them to three dimensions.  Every job is a DataFrame
plan; only model-sized data (centroids, dictionaries, per-dimension
statistics) ever reaches the Spark driver.
"""

__version__ = "0.1.0"
