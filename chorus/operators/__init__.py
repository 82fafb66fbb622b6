"""DataFrame-to-DataFrame operators; none triggers an action."""
