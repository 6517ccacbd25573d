"""Column expressions: parsing, exact arithmetic, business rules and classifiers."""
