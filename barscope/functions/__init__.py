"""Column expressions shared by indicators and screens."""
