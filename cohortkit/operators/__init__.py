"""Generic DataFrame operators that do not depend on the registry's column names."""
