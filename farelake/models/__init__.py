"""Statistical models of fares, trained and scored on the cluster."""
