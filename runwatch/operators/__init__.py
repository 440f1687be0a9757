"""DataFrame-in, DataFrame-out operators of the monitoring library."""
