"""Column expressions: label codes, cleaning rules, projections and hexagon arithmetic."""
