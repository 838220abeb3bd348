"""Column-level functions: keys, time, text, geometry and reply parsing."""
