"""DataFrame-to-DataFrame operators of the pipeline, free of I/O."""
