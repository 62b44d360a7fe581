"""End-to-end plans: each query reads the input tables and composes operators."""
