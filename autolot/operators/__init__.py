"""DataFrame-in, DataFrame-out jobs grouped by domain."""
