"""Reference implementations of corpus queries in DuckDB SQL, used to verify results in tests."""

from importlib.resources import files


def statement(name: str) -> str:
    """Load the named SQL statement, which expects views named after the input tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
