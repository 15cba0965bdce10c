"""Column expressions, plus a few array routines that run on executors."""
