"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from shelfworth.sources.folders import HadoopPath


@contextmanager
def stopped_before_marking(path_part: str) -> Iterator[None]:
    """Fail completion marker writes to paths containing ``path_part``; assert the block raises."""
    original_touch = HadoopPath.touch

    def fail_or_touch(path: HadoopPath) -> None:
        if path_part in str(path):
            raise RuntimeError("stopped on purpose")
        original_touch(path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(HadoopPath, "touch", fail_or_touch)
        yield
