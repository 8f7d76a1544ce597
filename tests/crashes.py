"""Fault injection for streaming tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException


@contextmanager
def crash_after(owner: type, method: str, calls: int = 1) -> Iterator[None]:
    """Patch ``method`` to raise after ``calls`` completed calls, and assert that the query in the block fails."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        call_number = next(call_counter)
        result = original_method(*args, **kwargs) if call_number <= calls else None
        if call_number >= calls:
            raise RuntimeError("crash for the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash for the test"
    ):
        patch.setattr(owner, method, failing_wrapper)
        yield
