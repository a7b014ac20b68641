"""DataFrame transformations for cleaning, exploring, preparing and evaluating data."""
