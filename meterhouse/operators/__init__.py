"""Generic DataFrame operators, independent of the trip schema. Columns, keys and rules are passed as arguments."""
