"""Token ids of whole texts, from a public tokenizer's file."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from sys import byteorder

import regex

from starforge.llm.texts import worker_model

_MOST_PIECES = 400_000
#: How byte-level tokenizers split texts: contractions, letters, digits, signs, white space. The
#: last white-space character before a word is a piece of its own.
_PIECES = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of ASCII and Latin letters with marks, which the plain module splits faster.
_MARKED = "À-ÖØ-öø-ɏ"
_LATIN_PIECES = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[A-Za-z{_MARKED}]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9{_MARKED}]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
)
_NOT_LATIN = re.compile(rf"[^\x00-\x7f{_MARKED}]")
#: Their vocabularies write each byte as one visible character: its own, or the next free from U+0100.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_LINE_ENDS = dict.fromkeys(map(ord, "\t\n\r"))


class _Known(dict[str, bytes]):
    """The ids of pieces seen so far; unseen ones are encoded when they are looked up."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self._encode(piece)
        return ids


class WordEncoder:
    """Encodes texts piece by piece and keeps the ids of the pieces it has seen.

    A byte-level tokenizer first splits its input into pieces (words with their leading space,
    numbers, signs), and no token crosses them. Other tokenizers encode each text as a whole.
    Strings of special tokens are ordinary text. The memory for seen pieces is bounded; beyond it
    they are forgotten and encoded again.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        kind = repr(self.tokenizer.pre_tokenizer)
        self.by_piece = (
            self.tokenizer.normalizer is None
            and kind.startswith("ByteLevel(")
            and "use_regex=True" in kind
            and "add_prefix_space=False" in kind
        )
        self.seen = _Known(self._piece)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned integers of ``width`` bytes."""
        if len(self.seen) > _MOST_PIECES:
            self.seen.clear()
        return [self._text(t) for t in texts]

    def _text(self, text: str) -> bytes:
        if not self.by_piece:
            return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if not _NOT_LATIN.search(text):
            pieces = _LATIN_PIECES.findall(text)
        elif text.translate(_LINE_ENDS).isprintable():
            pieces = _PIECES.findall(text)
        else:  # the libraries differ in what else they call white space
            visible = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return b"".join([self._visible(piece) for piece, _ in visible])
        return b"".join(map(self.seen.__getitem__, pieces))

    def _piece(self, piece: str) -> bytes:
        return self._visible((piece if piece.isascii() else piece.encode().decode("latin-1")).translate(_BYTE_NAMES))

    def _visible(self, piece: str) -> bytes:
        return self._packed([t.id for t in self.tokenizer.model.tokenize(piece)])

    def _packed(self, ids: list[int]) -> bytes:
        packed = array("H" if self.width == 2 else "I", ids)
        if byteorder == "big":
            packed.byteswap()
        return packed.tobytes()


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process for a tokenizer's file."""
    return worker_model(("tokenizer", path), lambda: WordEncoder(path))
