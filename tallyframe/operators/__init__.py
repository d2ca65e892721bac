"""DataFrame transformations. They perform no I/O other than checkpointing."""
