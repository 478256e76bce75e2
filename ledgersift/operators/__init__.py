"""DataFrame operators: features, sampling, rebalancing, fitting, scoring and evaluation."""
