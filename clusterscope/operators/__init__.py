"""DataFrame-in, DataFrame-out operators: records, features, clustering, scoring."""
