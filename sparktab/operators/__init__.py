"""DataFrame operators: cleaning, profiling, exploration, splits, preprocessing, models, evaluation."""
