"""Simulate a job failure after data is written but before it is committed."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from hailscope.sources.files import Storage


class Stopped(Exception):
    pass


@contextmanager
def stop_before_commit(number: int = 1):
    """Fail commit ``number`` (1-based) and all later commits with ``Stopped``; earlier ones succeed."""
    original_create_text = Storage.create_text
    call_counter = count(1)

    def create_text_or_fail(storage, path, text):
        if next(call_counter) >= number:
            raise Stopped(path)
        original_create_text(storage, path, text)

    with patch.object(Storage, "create_text", create_text_or_fail):
        yield
