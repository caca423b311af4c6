"""Token counting and training sequence packing."""
