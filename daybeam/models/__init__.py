"""Per-site regressors: fitting, scoring, ensembles, hyperparameter search and storage."""
