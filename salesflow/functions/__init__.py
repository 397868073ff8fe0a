"""Column expressions that use only Spark built-ins and work with ANSI mode on or off."""
