"""DataFrame operators: cleaning, profiling, labeling, sampling, features,
training, metrics and reply handling."""
