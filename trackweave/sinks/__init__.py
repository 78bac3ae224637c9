"""Writers for the outputs of the track jobs."""
