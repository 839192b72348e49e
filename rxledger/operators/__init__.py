"""Business rules implemented as DataFrame transformations. None of them publishes output."""
