"""Binary classifiers: fitting, tuning, reporting and the registry of saved runs."""
