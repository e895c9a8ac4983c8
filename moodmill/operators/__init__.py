"""DataFrame operators: ``DataFrame -> DataFrame`` steps shared by jobs and streams."""
