"""DataFrame transformations for cohorts, episodes, features and evaluation metrics."""
