"""Column expressions: feed parsing, business rules and stored-type conversions."""

from spendwatch.functions import parsing, rules, storage

__all__ = ["parsing", "rules", "storage"]
