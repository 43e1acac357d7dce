"""Reports on fares and data collection health."""
