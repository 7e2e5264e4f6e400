"""Jobs: each reads the tables of a folder, runs the operators, writes what it must and
returns its result as a DataFrame."""
