"""DataFrame-to-DataFrame operators of the traffic pipeline."""
