"""PySpark jobs for shopper features, purchase models, portfolio risk and request quotas."""
