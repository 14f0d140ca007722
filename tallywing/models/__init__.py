"""Statistical models of survey detections, trained on the cluster."""
