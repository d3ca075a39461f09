"""Column expressions for timestamps, market calculations, display formatting and strict JSON parsing."""
