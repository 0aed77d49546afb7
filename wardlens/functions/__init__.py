"""Column expression helpers that take column names or SQL strings and compile to built-in Spark functions."""
