"""Column expressions for text cleaning, answer extraction, templates and CSV parsing."""
