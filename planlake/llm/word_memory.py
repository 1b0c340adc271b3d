"""A bounded memory of what was worked out for words, for workers that read endless text."""

from __future__ import annotations

# Letters of western European languages, as a regular expression's character set.
LETTERS = "A-Za-z\u00DF-\u00F6\u00F8-\u00FF"


class WordMemory(dict):
    """Values by word.  When it is full, words not asked for since the last time are forgotten.

    New and used words are kept in this dict, older ones wait in ``before`` until they are asked
    for again or the next time the memory is full.
    A worker runs one job after another, so the memory in use takes over the room of the one before.
    """

    latest: WordMemory | None = None

    def __init__(self, most: int):
        super().__init__()
        self.most = most // 2
        self.before: dict = {}

    def make_room(self) -> None:
        """Forget words not used lately if there are too many; called when no word is in use."""
        if WordMemory.latest is not self:
            WordMemory.release()
            WordMemory.latest = self
        if len(self) > self.most:
            self.before = dict(self)
            self.clear()

    @staticmethod
    def release() -> None:
        """Empty the memory used last."""
        if WordMemory.latest is not None:
            WordMemory.latest.clear()
            WordMemory.latest.before = {}
            WordMemory.latest = None

    def missing(self, words: set) -> list:
        """Those of ``words`` that must be worked out; the others are ready in this dict."""
        new = words.difference(self)
        again = new.intersection(self.before)
        self.update((word, self.before[word]) for word in again)
        return [*(new - again)]
