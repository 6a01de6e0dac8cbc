"""DataFrame transformations and the models fitted on their output."""
