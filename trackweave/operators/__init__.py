"""DataFrame -> DataFrame building blocks of the track jobs."""
