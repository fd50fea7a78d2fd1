"""Native Spark expressions shared by the operators, as Columns or SQL strings."""
