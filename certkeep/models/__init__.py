"""Models trained on the records, with holdout metrics to evaluate them."""
