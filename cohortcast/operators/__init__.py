"""DataFrame-to-DataFrame building blocks of the activation study."""
