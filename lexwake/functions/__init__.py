"""Column expressions that are independent of ANSI mode and the session time zone."""
