"""Token ids of whole texts, encoded by a tokenizers file."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable

from tokenizers import Tokenizer

# White space with the word after it.  A byte-level tokenizer never joins a
# character with a space that follows it, so these pieces encode independently.
PIECE = re.compile(r"\s*\S+|\s+")
CLOSING = ".,;:!?"  # punctuation that a byte-level tokenizer parts from the letters before it
# A byte-level tokenizer writes each byte as one character: printable ones as themselves, the others from 256 on.
_printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPACE_LETTER = "\u0120"
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _printable)}
CACHED_PIECES = 400_000  # about 60 MB, which a worker process keeps between tasks
CACHED_LENGTH = 40

_encoders: dict[str, Encoder] = {}


class Encoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen before."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.cache: dict[str, bytes] = {"": b""}
        self.endings: dict[str, bytes] = {"": b""}
        self.model = self.tokenizer.model
        parts = json.loads(self.tokenizer.to_str())
        before = parts["pre_tokenizer"] or {}
        self.splits_letters = (parts["normalizer"] is None and parts["model"]["type"] == "BPE" and before.get("type") == "ByteLevel"
                               and before.get("use_regex", True) and not before["add_prefix_space"])

    def _known(self, text: str) -> bytes:
        """Ids of a short text that recurs often."""
        if text not in self.endings:
            self.endings[text] = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return self.endings[text]

    def _of_word(self, piece: str) -> bytes | None:
        """Ids of letters with at most one space before them and punctuation after; of two such words with a line break between.

        Their parts never merge, so the letters go straight to the tokenizer's model.  None for anything else.
        """
        word = piece.rstrip(CLOSING)
        if word[word[:1] == " ":].isalpha():
            if word.isascii():
                letters = word.replace(" ", SPACE_LETTER)
            else:
                letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
            return ids if len(word) == len(piece) else ids + self._known(piece[len(word):])
        head, line, tail = piece.partition("\n")
        if line and head and tail and tail[0] != " " and "\n" not in tail:
            first = self.cache.get(head) or self._of_word(head)
            last = first and (self.cache.get(tail) or self._of_word(tail))
            return last and first + self._known(line) + last
        return None

    def _ids_of(self, pieces: Iterable[str]) -> Iterable[tuple[str, bytes]]:
        """Ids of each piece."""
        rest = []
        for piece in pieces:
            ids = self._of_word(piece) if self.splits_letters else None
            if ids:
                yield piece, ids
            else:
                rest.append(piece)
        for start in range(0, len(rest), 10_000):
            part = rest[start:start + 10_000]
            for piece, found in zip(part, self.tokenizer.encode_batch(part, add_special_tokens=False), strict=True):
                yield piece, array("I", found.ids).tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as native 32-bit integers; null is an empty text."""
        texts = [text or "" for text in texts]
        if len(self.cache) > CACHED_PIECES:
            self.cache = {"": b""}
        cache = self.cache
        # Cutting before each space is right unless white space comes before it; then a piece ends in white space.
        split = [text.replace(" ", "\0 ").split("\0") for text in texts]
        new = set().union(*split).difference(cache)
        wrong = {piece for piece in new if piece[-1].isspace()}
        if wrong or any("\0" in text for text in texts):
            split = [PIECE.findall(text) if "\0" in text or not wrong.isdisjoint(pieces) else pieces
                     for text, pieces in zip(texts, split, strict=True)]
            new = set().union(*split).difference(cache)
        cache.update(list(self._ids_of(new)))
        found = [b"".join(map(cache.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > CACHED_LENGTH or piece[-1].isspace():
                del cache[piece]
        return found


def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file; tasks of one worker share its memory."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def slices(texts: list[str | None], characters: int = 2_000_000) -> Iterable[tuple[int, int]]:
    """Index ranges of ``texts`` of about so many characters, one text at least."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= characters:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
