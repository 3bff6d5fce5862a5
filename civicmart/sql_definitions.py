"""What jobs return, stated a second time in DuckDB's SQL so that tests can compare the two.

The statements lie in each package's ``sql`` folder and read the input tables by name. They are
written for clarity, not for scale. ``{{name}}`` stands for another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Whether there is a statement of this name."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """The statement of this name, complete in itself."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(statement: str) -> str:
    """Put the statements that a text refers to in place of their names."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda found: f"(\n{load_definition(found[1])})", statement
    )
