"""Missing-value imputation for numeric columns using means, a single regression or chained regressions."""
