"""DataFrame -> DataFrame operators. Built-in column expressions throughout."""
