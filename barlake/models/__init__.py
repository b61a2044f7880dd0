"""Models trained on the lake's tables. Feature engineering and fitting run in Spark; only coefficients are collected."""
