"""DataFrame -> DataFrame operators.  They work on batch and streaming frames
unless their docstring says otherwise."""
