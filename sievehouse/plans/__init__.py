"""Business logic as DataFrame-to-DataFrame transformations that write no output."""
