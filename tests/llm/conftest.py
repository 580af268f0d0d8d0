from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def documents(
    table: Callable[..., DataFrame],
) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds a ``doc_id``, ``text`` DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table("doc_id long, text string", enumerate(texts))
