"""Generic DataFrame operators. Column roles are passed as arguments, and reports are returned as DataFrames."""
