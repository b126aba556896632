"""Column expressions: exact rates and rounding, geometry on nested arrays, colour ramps, captions."""
