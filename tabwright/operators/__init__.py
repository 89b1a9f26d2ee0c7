"""DataFrame operators: selecting rows, splitting, cleaning, imputing, scaling, encoding, profiling and evaluating."""
