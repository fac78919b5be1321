"""DataFrame -> DataFrame transforms of the payment pipeline."""
