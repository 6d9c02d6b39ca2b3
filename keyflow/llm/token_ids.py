"""Token ids of whole texts, from a byte-level tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

# A run of white space with the run of other characters after it. Characters 1C to 1F are no white
# space to the tokenizer, though Python counts them as such; texts without them take a faster pattern.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_PIECES = re.compile(r"\s*\S+|\s+")
_PIECES_WITH_SEPARATORS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# The tokenizer parts runs of letters, digits and marks (but for apostrophes) before it merges anything,
# and joins one space, but no line end, to the run after it.
_RUNS = re.compile(r"^\n| ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder(dict):
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens.

    A byte-level tokenizer never joins a character with white space after it, so a text's ids
    are those of its pieces (white space with the word after it) in turn. Words repeat, so this
    dictionary keeps the ids of the first ``kept_pieces`` different pieces: the same ids, several
    times faster. Strings that look like special tokens are ordinary text.
    """

    def __init__(self, path: str, kept_pieces: int = 500_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenize = self._tokenizer.model.tokenize
        self._raw = [np.array([at], "<u4").tobytes() for at in range(max(self._tokenizer.get_vocab().values()) + 1)]
        whole = ByteLevel(add_prefix_space=False, use_regex=False)
        # The letter that stands for each byte of a character in the tokenizer's vocabulary.
        self._letters = {at: whole.pre_tokenize_str(chr(at))[0][0] for at in range(1, 0x250)}
        self._kept = kept_pieces

    def __missing__(self, piece: str) -> bytes:
        runs = _RUNS.findall(piece)
        if len(runs) == 1 and runs[0] == piece:
            ids = self._merge(piece)
        elif "".join(runs) == piece:
            ids = b"".join([self.get(run) or self._merge(run) for run in runs])
        else:
            found, = self._tokenizer.encode_batch_fast([piece], add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
        if len(self) < self._kept:
            self[piece] = ids
        return ids

    def _merge(self, run: str) -> bytes:
        """The ids of a run that the tokenizer doesn't split before its merges."""
        letters = run.replace(" ", "Ġ") if run.isascii() and run != "\n" else run.translate(self._letters)
        return b"".join([self._raw[token.id] for token in self._tokenize(letters)])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; a null text has none."""
        for text in texts:
            text = text or ""
            pieces = _PIECES_WITH_SEPARATORS if any(mark in text for mark in _SEPARATORS) else _PIECES
            yield b"".join(map(self.__getitem__, pieces.findall(text)))


@functools.cache
def shared_encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file: later tasks of a worker know the words of earlier ones."""
    return Encoder(path)
