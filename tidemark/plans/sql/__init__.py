"""DuckDB SQL stating what some queries return, over tables registered under their names."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module."""
    return (_HERE / f"{name}.sql").read_text()
