"""Column expressions: field cleaning, percentages, compositions and tail probabilities."""
