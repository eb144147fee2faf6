"""DataFrame -> DataFrame building blocks of the delay study."""
