"""Column expressions that use only built-in Spark SQL functions, avoiding Python UDF overhead."""
