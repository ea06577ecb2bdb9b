"""Report plans over the unified alerts, and jobs that run them over stored tables."""
