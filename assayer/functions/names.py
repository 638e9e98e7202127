"""SQL identifier quoting."""


def quoted(name: str) -> str:
    """Quote a single identifier, escaping any backticks in it."""
    return "`" + name.replace("`", "``") + "`"


def quote_table_name(name: str) -> str:
    """Quote each part of a qualified name such as ``schema.table``."""
    return ".".join(map(quoted, name.split(".")))
