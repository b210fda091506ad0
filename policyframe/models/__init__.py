"""Models trained on claims data: rejection, severity, recovery, rating, segmentation and anomaly detection."""
