"""Machine learning models. Each job trains on part of the register and predicts on the holdout set for evaluation."""
