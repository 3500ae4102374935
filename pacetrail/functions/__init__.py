"""Column expressions shared by the operators: validation, wire codec, ids, geometry."""
