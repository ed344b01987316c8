"""Jobs and reports over a data directory, composed from the operators."""
