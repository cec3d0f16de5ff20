"""Token ids of whole texts, with a memory of words already seen.

Tokenizers that split at white space give a word the same ids wherever it
stands, and the pieces they cut a word into the same ids in every word. Texts
repeat most of both, so looking them up is several times as fast as encoding
every text. The ids are those of the tokenizers library.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: Long texts are encoded in parts of about this many characters, cut at a
#: single space between two visible ASCII characters.
PART = 4_000_000
GAP = re.compile(r"(?<=[!-~]) (?=[!-~])")
#: Words and pieces remembered, some 200 bytes each, and the longest of them.
REMEMBERED = 600_000
LONGEST = 64

#: How byte-level tokenizers cut texts that come without a pattern of their own.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Byte-level vocabularies write printable bytes as themselves, others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SIGNS = {b: b for b in PRINTABLE} | {b: 0x100 + k for k, b in enumerate(sorted({*range(256)} - PRINTABLE))}
SPACE = chr(BYTE_SIGNS[0x20])
#: Stands before the first word of a text, which has no space before it.
FIRST = "\0"


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The tokenizer's JSON, read once where the job starts.

    Tasks get the text itself, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Memory(dict):
    """Ids of strings, found on first use."""

    def __init__(self, find):
        self.find = find

    def __missing__(self, key) -> bytes:
        ids = self.find(key)
        if len(key) <= LONGEST:
            self[key] = ids
        return ids


class Encoder:
    """Encodes texts; strings of special tokens count as ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        steps = json.loads(definition)["pre_tokenizer"].get("pretokenizers", [])
        own = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        self.cut = regex.compile(own[0] if own else PIECES).findall
        #: Whether a leading space changes a word's ids.
        self.spaced = self._whole(" a") != self._whole("a")
        self.words = Memory(self._word)
        self.pieces = Memory(self._piece)

    def forget(self) -> None:
        self.words.clear()
        self.pieces.clear()

    def close(self) -> None:
        """Free all memory, which would outlive the task otherwise."""
        self.forget()
        self.words = self.pieces = None  # they refer back to the encoder
        pa.default_memory_pool().release_unused()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece[0] != "\n":
            signs = SPACE + piece[1:] if piece[0] == " " else piece
        else:
            signs = piece.encode().decode("latin-1").translate(BYTE_SIGNS)
        return array("I", [t.id for t in self.model.tokenize(signs)]).tobytes()

    def _word(self, word: str) -> bytes | None:
        """Ids of a word, with the space or line end before it where that counts.

        None if the white space around it or in it belongs to no single word.
        """
        before = ""
        if self.spaced:
            before = " "
            if word[:1] in (FIRST, "\n"):
                before, word = word[0].strip(FIRST), word[1:]
            if not word or not word.isprintable() and any(map(str.isspace, word)):
                return None
        elif not word:
            return b""
        # Latin letters change neither by composing nor by their neighbours.
        if not word.isprintable() or not word.isascii() and (max(word) > "\u024f" or "\u0130" in word):
            return self._whole(before + word)
        if not self.spaced:
            word = word.lower()
        # Most words are letters, with or without signs after them.
        letters = word.rstrip(punctuation)
        if not letters.isalpha():
            return b"".join(map(self.pieces.__getitem__, self.cut(before + word)))
        if before == "\n" or self.spaced and not before:
            ids = (self.pieces[before] if before else b"") + self.pieces[letters]
        elif letters == word:
            return self._piece(before + word)
        else:
            ids = self.words[letters]
        return ids + self.pieces[word[len(letters) :]] if letters != word else ids

    def _split(self, parts: list[str], first: list[bool]) -> pa.ListArray:
        if not self.spaced:
            return pc.ascii_split_whitespace(pa.array(parts, pa.large_string()))
        # Single spaces and line ends part words.
        marked = pa.array([FIRST + p if f else p[1:] for p, f in zip(parts, first)], pa.large_string())
        return pc.split_pattern(pc.replace_substring(marked, "\n", " \n"), " ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers."""
        if len(self.words) + len(self.pieces) > REMEMBERED:
            self.forget()
        owner, parts, first = zip(*[(k, p, i == 0) for k, t in enumerate(texts) for i, p in enumerate(split_text(t))])
        split = self._split(parts, first)
        words = split.flatten().dictionary_encode()
        gc.disable()  # the many short-lived tokens hold no cycles
        try:
            known = [self.words[w] for w in words.dictionary.to_numpy(zero_copy_only=False).tolist()]
        finally:
            gc.enable()
        size = np.array([-1 if x is None else len(x) // 4 for x in known])
        every = np.frombuffer(b"".join(filter(None, known)), "<u4")
        # Where the ids of each word in turn stand among those of all known words.
        word = words.indices.to_numpy()
        n = np.maximum(size, 0)
        begin, n = (np.cumsum(n) - n)[word], n[word]
        ends = np.append(0, np.cumsum(n))
        ids = every[np.repeat(begin - ends[:-1], n) + np.arange(ends[-1])]
        odd = np.append(0, np.cumsum(size[word] < 0))
        bounds = split.offsets.to_numpy()
        found: list[list[np.ndarray]] = [[] for _ in texts]
        for k, part, a, b in zip(owner, parts, bounds.tolist(), bounds[1:].tolist()):
            whole = odd[a] < odd[b] or self.spaced and FIRST in part
            found[k].append(np.frombuffer(self._whole(part), "<u4") if whole else ids[ends[a] : ends[b]])
        return [x[0] if len(x) == 1 else np.concatenate(x) for x in found]


def split_text(text: str):
    start = 0
    while len(text) - start > PART and (gap := GAP.search(text, start + PART)):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]
