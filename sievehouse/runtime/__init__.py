"""What every job needs from its cluster: a session, shared scratch space, side-by-side actions."""
