"""DataFrame-to-DataFrame building blocks of the cleaning, encoding and fitting jobs."""
