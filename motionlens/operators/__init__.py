"""DataFrame operators of the analysis: quality, profiling, features, sampling, clustering, selection,
reports, anomaly detection and scoring."""
