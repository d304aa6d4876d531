"""DataFrame-in, DataFrame-out transformations: activity, profiles, scores, networks, checks."""
