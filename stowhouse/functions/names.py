"""Quoting of SQL identifiers."""


def quote(name: str) -> str:
    """Quote a single column or database name."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(table: str) -> str:
    """Quote ``table`` or ``database.table``."""
    return ".".join(quote(part) for part in table.split("."))
