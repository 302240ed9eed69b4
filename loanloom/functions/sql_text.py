"""Helpers for quoting SQL identifiers and string literals.

Expressions repeated for every column of a wide table are built as SQL strings: a string reaches
the JVM in one call, whereas the equivalent ``Column`` tree needs one call per node.
"""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
