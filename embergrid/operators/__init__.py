"""DataFrame-to-DataFrame batch transformations, also used by the streaming jobs."""
