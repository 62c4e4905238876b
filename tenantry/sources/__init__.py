"""Schema definitions, readers and writers for job inputs and outputs."""
