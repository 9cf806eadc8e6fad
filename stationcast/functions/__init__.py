"""Column expressions: text cleansing, dates, measures and geometry.

Each function takes and returns a ``Column`` so it stays inside Spark's
generated code; nothing here runs Python per row.
"""
