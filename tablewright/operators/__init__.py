"""Generic DataFrame operators that use the caller's session without changing its configuration."""
