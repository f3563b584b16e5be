"""A bounded memory of words for tokenizers, which keeps the words that recur."""

from __future__ import annotations

from typing import Generic, TypeVar

Value = TypeVar("Value")


class WordCache(Generic[Value]):
    """``known`` maps words to what was found for them.

    Texts repeat some words all the time and hold many others once.  When more
    than ``most`` words are known, only those of the last two batches stay, which
    include the common ones.
    """

    def __init__(self, most: int):
        self.most = most
        self.known: dict[str, Value] = {}
        self.last: set[str] = set()

    def missing(self, words: set[str]) -> set[str]:
        """The words of a new batch that are not known yet, for the caller to add to ``known``."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > self.most:
            for word in self.known.keys() - self.last - words:
                del self.known[word]
        self.last = words
        return new
