"""Memoizing dictionaries for hot loops where even a cached function call is too expensive."""

from collections.abc import Callable

_MAX_CACHED_WORD_LENGTH = 40


class MemoCache(dict):
    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        self[key] = value = self._compute(key)
        return value


class BoundedWordCache(MemoCache):
    """A size-bounded ``MemoCache``. Long keys rarely repeat, so they are recomputed instead of cached."""

    __slots__ = ()

    def __missing__(self, word):
        value = self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = value
        return value

    def trim(self, max_size: int) -> None:
        """Evict the newest entries if the cache exceeds ``max_size``. Words seen first tend to be the most frequent."""
        if len(self) > max_size:
            for _ in range(len(self) - max_size * 3 // 4):
                self.popitem()
