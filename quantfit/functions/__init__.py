"""Column expressions and small scalar maths used across the package."""
