"""Column expressions shared by the operators: value validation, years, means,
number formatting, link normalization and the XHTML link scanner."""
