"""Exact tokenization of whole texts, at the cost of their distinct pieces only.

A text is cut at white space into pieces that have the same token ids alone as
in the text. The ids of pieces seen lately are remembered in a table that
numpy searches for many pieces at once. How the ids of a new piece are found
is up to the caller: by the ``tokenizers`` library or by merging symbols here.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.text import hash_ranges, is_space, text_bytes, word_ranges

#: Distinct pieces, and token ids of them, remembered by one Python worker: about 200 MB.
REMEMBERED = 2_000_000
REMEMBERED_IDS = 16_000_000

#: The split pattern that byte-level tokenizer files imply with ``use_regex``.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Ordinary texts hold only characters below this one: Latin, Greek and Cyrillic.
ORDINARY_END = 0x530


def _is_unusual(char: str) -> bool:
    """Whether normal forms, lower case or white space could differ between libraries for ``char``."""
    return (char in "\x1c\x1d\x1e\x1f\x85\xa0\u0130\u03a3" or unicodedata.combining(char) > 0
            or unicodedata.normalize("NFC", char) != char or unicodedata.category(char) == "Cn"
            or any(ord(c) >= ORDINARY_END for c in char.lower()))


def char_class(belongs: Callable[[str], bool]) -> str:
    """The ordinary characters that belong to a class, as the inside of a pattern's brackets."""
    chosen = [belongs(chr(c)) for c in range(ORDINARY_END)] + [False]
    edges = [c for c in range(ORDINARY_END + 1) if chosen[c] != (c > 0 and chosen[c - 1])]
    return "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in zip(edges[::2], edges[1::2], strict=True))


def ordinary_pattern(pattern: str) -> re.Pattern:
    """A split pattern with Unicode letter and number classes, for ordinary texts."""
    for name in "LN":
        inside = char_class(lambda c, name=name: unicodedata.category(c)[0] == name)
        pattern = pattern.replace(f"[\\p{{{name}}}]", f"[{inside}]")
        pattern = re.sub(rf"(\[\^[^\]]*)\\p\{{{name}\}}", lambda m, inside=inside: m[1] + inside, pattern)
        pattern = pattern.replace(f"\\p{{{name}}}", f"[{inside}]")
    return re.compile(pattern)


def read_definition(path: str) -> str:
    """The text of a tokenizer file, read where the job is planned and shipped with its functions."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies write for each of the 256 bytes."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    codes = {b: b for b in own} | {b: 256 + i for i, b in enumerate(others)}
    return [chr(codes[b]) for b in range(256)]


_ALPHABET = dict(enumerate(byte_alphabet()))


def as_symbols(piece: str) -> str:
    """A pre-token in the alphabet of byte-level vocabularies."""
    return piece.encode().decode("latin-1").translate(_ALPHABET)


class PieceTable:
    """Remembers the token ids of byte strings under their 64-bit hashes (open addressing, searched in bulk).

    At least half of the slots are always free, so every search ends: the table
    forgets what it holds before it exceeds ``limit`` pieces, and is made larger
    for as long as the texts of one call have more different pieces than that.
    """

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 limit: int = REMEMBERED, limit_ids: int = REMEMBERED_IDS) -> None:
        self.compute, self.limit, self.limit_ids = compute, limit, limit_ids
        self.forget()

    def forget(self, room: int = 0) -> None:
        """Empty the table and make room for ``limit`` pieces, or for ``room`` if that is more."""
        self.slots = 1 << (2 * max(self.limit, room) - 1).bit_length()
        self.keys = np.zeros(self.slots, np.uint64)
        self.entry = np.zeros(self.slots, np.int32)
        self.begin = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _search(self, hashes: np.ndarray) -> np.ndarray:
        """The slot that holds each hash, or minus one less than the free slot where its search ended."""
        mask = np.uint64(self.slots - 1)
        out = np.empty(len(hashes), np.int64)
        open_, slot = np.arange(len(hashes)), (hashes & mask).astype(np.int64)
        while len(open_):
            held = self.keys[slot]
            same = held == hashes[open_]
            done = same | (held == 0)
            out[open_[done]] = np.where(same, slot, -1 - slot)[done]
            open_, slot = open_[~done], (slot[~done] + 1) & int(mask)
        return out

    def _insert(self, hashes: np.ndarray, entries: np.ndarray) -> None:
        while len(hashes):
            slot = -1 - self._search(hashes)
            self.keys[slot] = hashes
            won = self.keys[slot] == hashes
            self.entry[slot[won]] = entries[won]
            hashes, entries = hashes[~won], entries[~won]

    def find(self, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The entry of each byte range of ``flat``; new ones are computed once."""
        hashes = hash_ranges(flat, starts, ends) | np.uint64(1)
        slot = self._search(hashes)
        new = np.flatnonzero(slot < 0)
        if len(new):
            keys, at = np.unique(hashes[new], return_index=True)
            if len(self.begin) + len(keys) > self.limit or len(self.ids) > self.limit_ids:
                keys, new = np.unique(hashes, return_index=True)
                self.forget(len(keys))
                at = np.arange(len(new))
            at, data = new[at], flat.tobytes()
            counts, ids = self.compute([data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            self._insert(keys, np.arange(len(keys), dtype=np.int32) + np.int32(len(self.begin) - 1))
            self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids])
            slot = self._search(hashes)
        return self.entry[slot]


def ragged(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions ``begin[i]`` to ``begin[i] + counts[i]`` of every ``i``, one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(begin - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Splitter:
    """Splits texts into pre-tokens as a tokenizer file says."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        self.spec = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = {t["content"]: t["id"] for t in self.spec.get("added_tokens") or []}
        strings = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self._special = re.compile(f"({strings})") if strings else None
        unusual = f"[^{char_class(lambda c: not _is_unusual(c))}]"
        self._odd = re.compile(f"{unusual}|{strings}" if strings else unusual).search
        self.drops_space = self.byte_level = False
        self._lower, self._find = self._plain_rule()

    def _plain_rule(self) -> tuple[bool, Callable[[str], list[str]] | None]:
        """Whether ordinary texts are lower-cased, and the function that splits them, or None if unknown."""
        norm, pre = self.spec.get("normalizer") or {}, self.spec.get("pre_tokenizer") or {}
        norms = norm.get("normalizers", [norm] if norm else [])
        pres = pre.get("pretokenizers", [pre])
        last = pres[-1]
        if last.get("type") != "ByteLevel" or last.get("add_prefix_space"):
            return False, None
        if len(pres) == 1 and last.get("use_regex") and not norms:
            self.byte_level = True
            return False, ordinary_pattern(BYTE_LEVEL_PATTERN).findall
        known = all(n["type"] in ("NFC", "Lowercase") or n["type"] == "Replace" and n["pattern"] == {"Regex": "\\s+"}
                    and n["content"] == " " for n in norms)
        if known and len(pres) == 2 and not last.get("use_regex") and pres[0].get("type") == "Split" \
                and pres[0].get("behavior") == "Removed" and pres[0].get("invert"):
            pattern = pres[0]["pattern"].get("Regex", "")
            # White space may only be excluded by the pattern: then it never matters how much of it there is.
            if pattern and not re.search(r"\\[sS]|[ .]", re.sub(r"\[\^\\s", "[^", pattern)):
                self.drops_space = not any(re.search(r"\s", s) for s in self.special)
                return any(n["type"] == "Lowercase" for n in norms), ordinary_pattern(pattern).findall
        return False, None

    def plain(self, text: str) -> list[str] | None:
        """The pre-tokens of an ordinary text; None for texts that :meth:`whole` has to split."""
        if self._find is None or self._odd(text):
            return None
        return self._find(text.lower() if self._lower else text)

    def whole(self, text: str) -> list[str | int]:
        """Pre-tokens in the vocabulary's alphabet, with the ids of special strings between them."""
        out: list[str | int] = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                norm, pre = self.library.normalizer, self.library.pre_tokenizer
                part = norm.normalize_str(part) if norm else part
                out += [p for p, _ in pre.pre_tokenize_str(part)] if pre else [part]
        return out


#: White space beyond ASCII, and the separators that some libraries count as white space.
WIDE_SPACE = "[\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


class TextEncoder:
    """Token ids of whole texts.

    Special strings in a text are handled as the ``tokenizers`` library does
    by default; nothing is added, cut or padded. ``tokenize`` gives the ids of
    pre-tokens written in the vocabulary's alphabet; by default it is the
    library's own model.
    """

    def __init__(self, definition: str,
                 tokenize: Callable[[list[str]], tuple[np.ndarray, np.ndarray]] | None = None) -> None:
        self.splitter = Splitter(definition)
        self.tokenize = tokenize or self._library_tokenize
        self.table = PieceTable(self._encode_pieces)

    def _library_tokenize(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self.splitter.library.model.tokenize
        found = [[t.id for t in tokenize(p)] for p in pieces]
        return np.array([len(f) for f in found], np.int64), np.array([*chain.from_iterable(found)], np.uint32)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token counts of the pieces and their ids; each distinct pre-token is tokenized once."""
        sizes, parts, special = [], [], {}
        for piece in map(bytes.decode, pieces):
            split = self.splitter.plain(piece)
            if split is None:
                split = self.splitter.whole(piece)
                special |= {len(parts) + i: p for i, p in enumerate(split) if isinstance(p, int)}
                split = [b"" if isinstance(p, int) else p.encode() for p in split]  # bytes: in the alphabet already
            sizes.append(len(split))
            parts += split
        owners = np.repeat(np.arange(len(pieces)), sizes)
        distinct = {p: i for i, p in enumerate(dict.fromkeys(parts))}
        counts, ids = self.tokenize([p.decode() if isinstance(p, bytes) else as_symbols(p) for p in distinct])
        which = np.fromiter(map(distinct.__getitem__, parts), np.int64, len(parts))
        sizes, begin = counts[which], (np.cumsum(counts) - counts)[which]
        if special:
            at = np.array([*special])
            begin[at], sizes[at] = len(ids) + np.arange(len(at)), 1
            ids = np.concatenate([ids, np.array([*special.values()], np.uint32)])
        total = np.bincount(owners, sizes, len(pieces)).astype(np.int64)
        return total, ids[ragged(begin, sizes)]

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of the texts, and where their pieces start and end."""
        flat, at = text_bytes(texts)
        starts, ends = word_ranges(flat, at)
        if self.splitter.drops_space:
            return flat, starts, ends
        odd = np.ones(len(texts), bool)
        if self.splitter.byte_level:
            odd = pc.match_substring_regex(texts, WIDE_SPACE).to_numpy(zero_copy_only=False)
            for string in self.splitter.special:
                odd = odd | pc.match_substring(texts, string).to_numpy(zero_copy_only=False)
        # A word takes one space before it. Of other white space before a word, the last character stands alone.
        text_start = np.zeros(len(flat) + 1, bool)
        text_start[at] = True
        led = ~text_start[starts] & (flat[starts - 1] == 0x20)
        begin = starts - led
        gap_start = np.sort(np.concatenate([at[:-1], ends]), kind="stable")  # both are in order, so this merges them
        gap_start = gap_start[np.diff(gap_start, prepend=-1) > 0]
        gap_end = np.append(begin, len(flat))[np.searchsorted(starts, gap_start)]
        gap_end = np.minimum(gap_end, np.append(at, len(flat))[np.searchsorted(at, gap_start, "right")])
        alone = starts[~led & ~text_start[starts]] - 1
        alone = alone[is_space(flat[alone])]
        last = np.isin(gap_end - 1, alone) & (gap_end > gap_start)
        gap_end = gap_end - last
        full = gap_end > gap_start
        begin = np.concatenate([begin, gap_start[full], alone])
        end = np.concatenate([ends, gap_end[full], alone + 1])
        if odd.any():
            owner = np.searchsorted(at, begin, "right") - 1
            keep = ~odd[owner]
            whole = np.flatnonzero(odd & (np.diff(at) > 0))
            begin, end = np.concatenate([begin[keep], at[whole]]), np.concatenate([end[keep], at[whole + 1]])
        order = np.argsort(begin, kind="stable")
        return flat, begin[order], end[order]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Where each text's ids would begin in the result of :meth:`encode` (and the last end)."""
        flat, starts, ends = self._cut(texts)
        entries = self.table.find(flat, starts, ends)
        sums = np.concatenate([[0], np.cumsum(self.table.begin[entries + 1] - self.table.begin[entries])])
        return sums[np.searchsorted(starts, text_bytes(texts)[1])]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a large-string column without nulls, and where each text's ids begin (and the last end)."""
        flat, starts, ends = self._cut(texts)
        entries = self.table.find(flat, starts, ends)
        begin = self.table.begin[entries]
        counts = self.table.begin[entries + 1] - begin
        sums = np.concatenate([[0], np.cumsum(counts)])
        return self.table.ids[ragged(begin, counts)], sums[np.searchsorted(starts, text_bytes(texts)[1])]


@lru_cache(maxsize=4)
def library_encoder(definition: str) -> TextEncoder:
    """One encoder for each tokenizer and Python worker."""
    return TextEncoder(definition)
