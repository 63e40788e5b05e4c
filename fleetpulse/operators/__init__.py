"""DataFrame-to-DataFrame operators, grouped by the question they answer."""
