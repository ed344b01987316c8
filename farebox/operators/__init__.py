"""DataFrame-to-DataFrame operators of the cleaning and aggregation stages."""
