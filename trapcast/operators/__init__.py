"""DataFrame-to-DataFrame operators: enrichment joins, cleaning, encodings, ordering, statistics,
metrics, model fits and sinks. Learned steps have separate fit and apply functions."""
