"""Statistical cross-checks of the imputation rule, and risk scores to prioritize analyst review."""
