"""Fault injection that simulates a job crashing partway through its writes."""

import os
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from marketflow.sources.files import Folder


class Faults:
    """Intercepts every commit, so failures can be injected in different folders concurrently."""

    def __init__(self):
        self._lock = threading.Lock()
        self._planned: dict[str, str] = {}
        self._stopped: set[str] = set()

    @contextmanager
    def installed(self) -> Iterator["Faults"]:
        original_move = Folder.move

        def move_or_fail(folder, name, new_name):
            target = os.path.normpath(f"{folder.path}/{new_name}")
            root = next(
                (path for path in list(self._planned) if target.startswith(path)), None
            )
            if root is None:
                return original_move(folder, name, new_name)
            with self._lock:
                if root not in self._stopped:
                    original_move(folder, name, new_name)
                if root in self._stopped or self._planned[root] in target.removeprefix(
                    root
                ):
                    self._stopped.add(root)
                    raise OSError("stopped for the test")

        with mock.patch.object(Folder, "move", move_or_fail):
            yield self

    @contextmanager
    def stop_at_commit(self, folder: Path, path_substring: str = "") -> Iterator[None]:
        """Inject a failure just after the first matching commit and assert that the block raises.

        A commit matches if its path under ``folder`` contains ``path_substring``. To simulate a
        real crash, all later commits under ``folder`` also fail until the block exits.
        """
        root = f"{folder}/"
        self._planned[root] = path_substring
        try:
            with pytest.raises(Exception, match="stopped for the test"):
                yield
        finally:
            del self._planned[root]
            self._stopped.discard(root)
