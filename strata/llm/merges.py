"""Byte-pair merging: two ways to turn pre-tokens into vocabulary ids by the merge ranks of a tokenizer file."""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np

from strata.llm.text import mix
from strata.llm.tokenizer import TextEncoder, ragged


class MergeRules:
    """Vocabulary and merge ranks of a byte-pair tokenizer file."""

    def __init__(self, model: dict) -> None:
        if model.get("type") != "BPE" or model.get("dropout") or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("a plain byte-pair model is needed")
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: (left id, right id) -> (rank, id of the merged symbol)
        self.ranks = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.one_way = len({new for _, new in self.ranks.values()}) == len(self.ranks)

    def symbols(self, piece: str) -> list[int]:
        """The ids of a pre-token's characters; characters that the vocabulary lacks are left out."""
        marked = [*piece[:-1], piece[-1] + self.end] if piece else []
        return [self.vocab[c] for c in marked if c in self.vocab]


class PairTable:
    """Merge ranks by pair of ids, looked up for whole arrays of pairs."""

    ABSENT = np.int64(1 << 40)

    def __init__(self, rules: MergeRules) -> None:
        self.bits = np.uint64(max(1, 4 * len(rules.ranks)).bit_length())
        size = 1 << int(self.bits)
        self.key = np.full(size, -1, np.int64)
        self.value = np.full((size, 2), self.ABSENT, np.int64)
        keys = np.array([a << 32 | b for a, b in rules.ranks], np.int64)
        values = np.array([*rules.ranks.values()], np.int64).reshape(-1, 2)
        slot = self._slot(keys)
        while len(keys):
            free = self.key[slot] == -1
            self.key[slot[free]] = keys[free]
            won = self.key[slot] == keys
            self.value[slot[won]] = values[won]
            keys, values, slot = keys[~won], values[~won], (slot[~won] + 1) % size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) >> (np.uint64(64) - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; pairs that never merge have the rank ``ABSENT``."""
        keys = left << 32 | right
        slot = self._slot(keys)
        held = self.key[slot]
        going = np.flatnonzero((held != keys) & (held != -1))
        while len(going):
            slot[going] = (slot[going] + 1) % len(self.key)
            held = self.key[slot[going]]
            going = going[(held != keys[going]) & (held != -1)]
        found = self.key[slot] == keys
        return np.where(found, self.value[slot, 0], self.ABSENT), self.value[slot, 1]


class LongWord:
    """The symbols of one very long pre-token, merged at all places of the lowest rank at once.

    The ranks of neighbouring pairs are remembered by place, in blocks whose
    lowest ranks are remembered too. A pass therefore reads the blocks with a
    pair to merge only, and looks up the pairs beside merged places only.
    """

    BLOCK = 512

    def __init__(self, symbols: np.ndarray, pairs: PairTable, one_way: bool) -> None:
        n = len(symbols)
        self.pairs, self.one_way, self.end = pairs, one_way, n
        self.symbol = np.append(symbols, -1)
        self.after, self.before = np.arange(1, n + 2), np.arange(-1, n)
        size = -(-n // self.BLOCK) * self.BLOCK
        self.rank, self.merged = np.full(size, PairTable.ABSENT), np.zeros(size, np.int64)
        self.rank[:n - 1], self.merged[:n - 1] = pairs.ranks(symbols[:-1], symbols[1:])
        self.blocks = self.rank.reshape(-1, self.BLOCK)
        self.lowest = self.blocks.min(1)

    def _places(self) -> np.ndarray:
        """Where the lowest rank stands, without places that overlap."""
        low = self.lowest.min()
        if low == PairTable.ABSENT:
            return np.zeros(0, np.int64)
        at = np.flatnonzero(self.lowest == low)
        row, col = np.nonzero(self.blocks[at] == low)
        hit = at[row] * self.BLOCK + col
        if not self.one_way:
            return hit[:1]
        first = np.flatnonzero(np.concatenate([[True], self.after[hit[:-1]] != hit[1:]]))
        return hit[(np.arange(len(hit)) - np.repeat(first, np.diff(np.append(first, len(hit))))) % 2 == 0]

    def merge(self) -> np.ndarray:
        """The ids that survive."""
        while len(hit := self._places()):
            gone = self.after[hit]
            self.symbol[hit], self.symbol[gone] = self.merged[hit], -1
            self.after[hit] = self.after[gone]
            self.before[self.after[hit]] = hit
            self.rank[gone] = PairTable.ABSENT
            left = self.before[hit]
            near = np.unique(np.concatenate([hit, left[left >= 0]]))
            right = self.after[near]
            rank, merged = self.pairs.ranks(self.symbol[near], np.maximum(self.symbol[right], 0))
            self.rank[near], self.merged[near] = np.where(right < self.end, rank, PairTable.ABSENT), merged
            touched = np.unique(np.concatenate([near, gone]) // self.BLOCK)
            self.lowest[touched] = self.blocks[touched].min(1)
        return self.symbol[self.symbol >= 0]


class ArrayMerger:
    """Merges many pre-tokens at once.

    The symbols of all pre-tokens stand in one flat array. Each pass looks up
    the rank of every neighbouring pair, finds the lowest of each pre-token
    and merges its places there, from the left and without overlap.
    Pre-tokens without a pair to merge leave the array. Pre-tokens with more
    than ``LONG`` symbols need many passes, so each is merged as a :class:`LongWord`.
    """

    LONG = 1000

    def __init__(self, definition_model: dict) -> None:
        self.rules = MergeRules(definition_model)
        self.pairs = PairTable(self.rules)

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        start = [self.rules.symbols(p) for p in pieces]
        counts = np.array([len(s) for s in start], np.int64)
        symbols = np.array([x for s in start for x in s], np.int64)
        owner = np.repeat(np.arange(len(pieces)), counts)
        long_ = np.flatnonzero(counts > self.LONG)
        done_owner, done_symbols = [], []
        for i in long_.tolist():
            done_symbols.append(LongWord(np.array(start[i], np.int64), self.pairs, self.rules.one_way).merge())
            done_owner.append(np.full(len(done_symbols[-1]), i))
        if len(long_):
            short = (counts <= self.LONG)[owner]
            owner, symbols = owner[short], symbols[short]
        while len(symbols):
            same = owner[:-1] == owner[1:]
            rank = np.full(len(symbols), PairTable.ABSENT)
            merged = np.zeros(len(symbols), np.int64)
            at = np.flatnonzero(same)
            rank[at], merged[at] = self.pairs.ranks(symbols[at], symbols[at + 1])
            begin = np.flatnonzero(np.concatenate([[True], ~same]))
            lowest = np.minimum.reduceat(rank, begin)
            sizes = np.diff(np.append(begin, len(symbols)))
            over = np.repeat(lowest == PairTable.ABSENT, sizes)
            done_owner.append(owner[over])
            done_symbols.append(symbols[over])
            hit = np.flatnonzero((rank == np.repeat(lowest, sizes)) & ~over)
            if len(hit):
                run = np.concatenate([[True], np.diff(hit) != 1])
                if self.rules.one_way:  # of touching places, every second merges: a a a -> aa a
                    first = np.flatnonzero(run)
                    hit = hit[(np.arange(len(hit)) - np.repeat(first, np.diff(np.append(first, len(hit))))) % 2 == 0]
                else:  # a merged symbol could take part in an earlier merge, so only the first place merges
                    hit = hit[np.concatenate([[True], np.diff(owner[hit]) != 0])]
            symbols[hit] = merged[hit]
            keep = ~over
            keep[hit + 1] = False
            owner, symbols = owner[keep], symbols[keep]
        owner = np.concatenate([np.zeros(0, np.int64), *done_owner])
        symbols = np.concatenate([np.zeros(0, np.int64), *done_symbols])
        return np.bincount(owner, minlength=len(pieces)), symbols[np.argsort(owner, kind="stable")].astype(np.uint32)


class QueueMerger:
    """Merges one pre-token at a time with a priority queue over a doubly linked list of symbols.

    The queue holds (rank, place) of every pair that may merge. Merging takes
    the right symbol out of the list and queues the two new pairs; entries
    whose symbols have changed since are skipped when they come up.
    """

    def __init__(self, definition_model: dict) -> None:
        self.rules = MergeRules(definition_model)

    def merge(self, piece: str) -> list[int]:
        """The ids of one pre-token."""
        symbol: list[int | None] = [*self.rules.symbols(piece)]
        find, n = self.rules.ranks.get, len(symbol)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        queue = [(*found, i) for i in range(n - 1) if (found := find((symbol[i], symbol[i + 1])))]
        heapq.heapify(queue)
        while queue:
            rank, new, i = heapq.heappop(queue)
            j = after[i]
            if symbol[i] is None or j >= n or find((symbol[i], symbol[j])) != (rank, new):
                continue
            symbol[i], symbol[j] = new, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := find((new, symbol[k])):
                    heapq.heappush(queue, (*found, i))
            if (h := before[i]) >= 0 and (found := find((symbol[h], new))):
                heapq.heappush(queue, (*found, h))
        return [s for s in symbol if s is not None]

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.merge(p) for p in pieces]
        return np.array([len(f) for f in found], np.int64), np.array([x for f in found for x in f], np.uint32)


@lru_cache(maxsize=4)
def merging_encoder(definition: str, merger: type) -> TextEncoder:
    """An encoder that merges symbols here; one for each tokenizer, way and Python worker."""
    encoder = TextEncoder(definition)
    encoder.tokenize = merger(encoder.splitter.spec["model"])
    return encoder


class Decoder:
    """Texts of id sequences: the vocabulary's strings, joined as the tokenizer file's decoder does."""

    def __init__(self, definition: str) -> None:
        splitter = merging_encoder(definition, QueueMerger).splitter
        vocab = splitter.spec["model"]["vocab"] | splitter.special
        strings = [""] * (max(vocab.values()) + 1)
        for string, i in vocab.items():
            strings[i] = string
        kind = (splitter.spec.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"decoder {kind} is not supported")
        if kind == "ByteLevel":
            from strata.llm.tokenizer import byte_alphabet

            codes = {c: b for b, c in enumerate(byte_alphabet())}
            parts = [bytes(codes[c] for c in s) if all(c in codes for c in s) else s.encode() for s in strings]
        else:  # without a decoder, tokens are set apart by spaces
            parts = [s.encode() + b" " for s in strings]
        self.spaced = kind is None
        self.counts = np.array([len(p) for p in parts], np.int64)
        self.begin = np.cumsum(self.counts) - self.counts
        self.flat = np.frombuffer(b"".join(parts), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of one sequence in UTF-8; bytes that form no character become U+FFFD."""
        out = self.flat[ragged(self.begin[ids], self.counts[ids])].tobytes()
        return out[:-1] if self.spaced else out.decode(errors="replace").encode()


@lru_cache(maxsize=4)
def decoder(definition: str) -> Decoder:
    """One decoder for each tokenizer and Python worker."""
    return Decoder(definition)
