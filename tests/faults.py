"""Fault injection for simulating job failures at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from starmart.sources.files import Location


class Faults:
    """Injects commit failures for selected output directories."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self._planned: dict[str, tuple[Iterator[int], bool]] = {}
        self._create_text = Location.create_text
        monkeypatch.setattr(
            Location, "create_text", lambda location, text: self._commit(location, text)
        )

    @contextmanager
    def stop(
        self, out_dir: str, at_commit: int, *, takes_effect: bool = False
    ) -> Iterator[None]:
        """Inject a failure at commit `at_commit` (1-based) and assert that the block raises.

        The failure occurs after the data files are written. If `takes_effect` is set,
        the commit is recorded and the job fails immediately afterwards.
        """
        self._planned[out_dir] = count(at_commit - 1, -1), takes_effect
        with pytest.raises(Exception, match="stopped by the test"):
            yield
        del self._planned[out_dir]

    def _commit(self, location: Location, text: str) -> None:
        out_dir = location.uri.removeprefix("file:").partition("/_commits/")[0]
        countdown, takes_effect = self._planned.get(out_dir, (count(1), False))
        commits_left = next(countdown)
        if commits_left > 0 or (commits_left == 0 and takes_effect):
            self._create_text(location, text)
        if commits_left <= 0:
            raise OSError("stopped by the test")
