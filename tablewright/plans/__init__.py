"""Query plan utilities: table sizing, checkpointing and optimization barriers."""
