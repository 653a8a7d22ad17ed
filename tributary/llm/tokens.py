"""Encoding whole corpora with a stored tokenizer file.

Most words of a corpus repeat, and the vocabularies used here never merge
across a single space, so each stretch between spaces is encoded once per
Python worker and remembered. The ids are those of encoding the whole text; a text
that holds one of the tokenizer's own markers, such as an end mark, is encoded whole.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

MAX_REMEMBERED = 600_000


class StretchEncoder:
    """Little-endian unsigned 32-bit ids of texts, by remembered stretches.

    ``keep_space``: the vocabulary joins a space to the word after it; otherwise
    white space only separates words. Null counts as the empty text.
    """

    def __init__(self, path: str, keep_space: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.markers = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.keep_space = keep_space
        self.known: dict[str, bytes | None] = {}

    def _stretches(self, text: str) -> list[str]:
        if self.keep_space:
            return text.replace(" ", "\0 ").split("\0")
        return text.split(" ")

    def _splits_a_run(self, stretch: str) -> bool:
        """A space followed by more white space (or nothing) belongs to a longer run."""
        return self.keep_space and stretch[:1] == " " and (len(stretch) == 1 or stretch[1].isspace())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        texts = [t or "" for t in texts]
        split = [self._stretches(t) for t in texts]
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        for stretch, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[stretch] = None if self._splits_a_run(stretch) else array("I", found.ids).tobytes()
        out = []
        for text, parts in zip(texts, split):
            ids = [self.known[p] for p in parts]
            if None in ids or (self.keep_space and "\0" in text) or any(m in text for m in self.markers):
                whole = self.tokenizer.encode(text, add_special_tokens=False).ids
                out.append(array("I", whole).tobytes())
            else:
                out.append(b"".join(ids))
        return out


@lru_cache(maxsize=2)
def encoder(path: str, keep_space: bool) -> StretchEncoder:
    """The worker's own encoder, kept between tasks."""
    return StretchEncoder(path, keep_space)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(column, size: int = 128):
    """The values of an Arrow column in short lists, so few texts are held split at once."""
    for at in range(0, len(column), size):
        yield column.slice(at, size).to_pylist()
