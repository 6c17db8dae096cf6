"""Token ids of short pieces of text, exactly as the tokenizers library gives them, at less cost for each.

For a byte-level BPE most of the library's time on a short string goes into
bookkeeping around the merges. Pieces of Latin letters, digits and
punctuation are therefore split into words here, by the tokenizer's own
pattern, and each new word goes straight to the library's BPE model. Every
other piece, and every piece for a tokenizer set up in another way, is encoded
by the library as a whole.
"""

from __future__ import annotations

import json
import os
import re
import struct

import regex
from tokenizers import Tokenizer

from cohortcast.llm.worker_memory import Remembering

#: Split pattern of byte-level tokenizers that name none of their own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Composed characters whose class and lower case every Unicode version agrees on.
PLAIN = re.compile(r" ?[!-~¡-Ɂ]+")
#: Texts of such characters, whose lower case is that of their pieces.
PLAIN_TEXT = re.compile(r"[ \t\r\n!-~¡-Ɂ]*")
#: White space to Python but not to the library's patterns.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORDS_KEPT = 400_000


def byte_alphabet() -> dict[int, int]:
    """Printable stand-ins of bytes in byte-level vocabularies: printable Latin-1 stays, others follow from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class PieceEncoder:
    """Encodes pieces that no merge, word or normalisation step reaches across."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenize = self.tokenizer.model.tokenize
        self.alphabet = byte_alphabet()
        self.split, self.lower = _known_setup(json.loads(definition))
        self.words = Remembering(self._word, WORDS_KEPT)

    def encode(self, piece: str) -> bytes:
        """Ids, as little-endian unsigned 32-bit integers, of a piece without strings of special tokens."""
        if self.split is None or not PLAIN.fullmatch(piece):
            return self.encode_whole(piece)
        if self.lower:
            piece = piece.lower()
        if piece.isalpha():
            return self.words[piece]
        return b"".join(map(self.words.__getitem__, self.split(piece)))

    def plain_words(self, piece: str) -> list[str] | None:
        """The words of a piece in the case that the model sees, or ``None`` if only the library can tell."""
        if self.split is None or not PLAIN.fullmatch(piece):
            return None
        if self.lower:
            piece = piece.lower()
        return [piece] if piece.isalpha() else self.split(piece)

    def word_length(self, word: str) -> int:
        """Number of tokens of one of ``plain_words``."""
        return len(self.tokenize(self._seen(word)))

    def stands_alone(self, text: str) -> bool:
        """Whether a text must go to the library whole: special tokens and separators reach across pieces."""
        return any(c in text for c in SEPARATORS) or any(s in text for s in self.special)

    def encode_whole(self, text: str) -> bytes:
        """Ids of any text; strings of special tokens become their ids, as is the library's default."""
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        return pack_ids([t.id for t in self.tokenize(self._seen(word))])

    def _seen(self, word: str) -> str:
        return word if word.isascii() and " " not in word else word.encode().decode("latin-1").translate(self.alphabet)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _known_setup(settings: dict) -> tuple:
    """The word split and whether case is dropped, or (None, False) for steps not covered here."""
    normalizers = {s["type"] for s in _steps(settings["normalizer"], "normalizers")}
    splits = _steps(settings["pre_tokenizer"], "pretokenizers")
    own = [s["pattern"].get("Regex") for s in splits if s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"]]
    byte_level = [s for s in splits if s["type"] == "ByteLevel" and not s["add_prefix_space"]]
    known = (
        settings["model"]["type"] == "BPE" and normalizers <= {"NFC", "Replace", "Lowercase"}
        and len(byte_level) == 1 and len(own) + 1 == len(splits) and len(own) != byte_level[0]["use_regex"]
    )
    if not known:
        return None, False
    return regex.compile(own[0] if own else BYTE_LEVEL_PATTERN).findall, "Lowercase" in normalizers


def _steps(part: dict | None, name: str) -> list[dict]:
    return part.get(name, [part]) if part else []
