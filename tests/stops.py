"""Fault injection that simulates a cluster failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillhouse.files import Location

_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_commit(table: str, version: int) -> Iterator[None]:
    """Fail the enclosed job between writing a table version and creating its commit marker."""
    original_touch = Location.touch

    def touch_or_fail(marker: Location) -> None:
        if f"/{table}/" in str(marker) and str(marker).endswith(f"_version_{version}"):
            raise OSError(_MESSAGE)
        original_touch(marker)

    with patch.object(Location, "touch", touch_or_fail), pytest.raises(
        Exception, match=_MESSAGE
    ):
        yield
