"""Models trained on the cluster for imputation, prediction and anomaly detection."""
