"""Tables updated incrementally with Structured Streaming as ledger files arrive."""
