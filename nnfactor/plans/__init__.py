"""Training, the estimator, experiments, and the jobs that run them over a folder of tables."""
