"""The star-schema build, catalogue and workforce reports, and check jobs."""
