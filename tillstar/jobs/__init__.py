"""Jobs that load, rebuild and publish the stored tables."""
