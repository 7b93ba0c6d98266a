"""Column expressions that use only Spark built-in functions and are independent of time zone and ANSI mode."""
