"""DataFrame-to-DataFrame operators; each is one declarative Spark plan."""
