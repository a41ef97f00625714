"""Column expressions shared by the operators: hash draws, losses, activations."""
