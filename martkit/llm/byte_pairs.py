"""Byte-pair merges of many words at once, as ragged numpy arrays of token ids.

All words of a batch lie in one array of symbols. In each round every word that still has a known
pair merges its lowest-ranked one (the leftmost of equals), so the number of rounds follows the
merges of one word, not the number of words. Very long words are merged one by one with a heap.
"""

from __future__ import annotations

import base64
import heapq
import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.llm import text_arrays


LONG_WORD = 256
TOGETHER = 4096
_NONE = np.int64(1 << 62)

#: Splits a text into the pieces that are merged separately: contractions, letters, digits, other
#: signs (each with one blank before it), and white space.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
          r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")


@dataclass
class Merges:
    """Pairs of token ids that merge, in an open-addressed table; ids of single bytes; tokens' bytes.

    ``whole`` holds tokens that are taken as they are when a piece equals them, though merging the
    piece's bytes would end elsewhere.
    """

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    bytes_to_id: np.ndarray
    tokens: list[bytes]
    whole: dict[bytes, int]

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the table, -1 for pairs that don't merge."""
        wanted = (left.astype(np.int64) << 32) | right
        place = _slot(wanted, len(self.keys))
        found = np.full(len(wanted), -1, np.int64)
        open_ = np.arange(len(wanted))
        while len(open_):
            there = self.keys[place[open_]]
            hit = there == wanted[open_]
            found[open_[hit]] = place[open_[hit]]
            open_ = open_[~hit & (there >= 0)]
            place[open_] = (place[open_] + 1) & (len(self.keys) - 1)
        return found


def _slot(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _merges(pairs: dict[tuple[int, int], tuple[int, int]], tokens: list[bytes]) -> Merges:
    size = 1 << max(4, (4 * len(pairs)).bit_length())
    table = Merges(np.full(size, -1, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int32),
                   np.zeros(256, np.int32), tokens, {})
    for (left, right), (rank, result) in pairs.items():
        place = int(_slot(np.array([(left << 32) | right]), size)[0])
        while table.keys[place] >= 0:
            place = (place + 1) & (size - 1)
        table.keys[place], table.ranks[place], table.results[place] = (left << 32) | right, rank, result
    singles = {token: i for i, token in enumerate(tokens) if len(token) == 1}
    table.bytes_to_id[:] = [singles[bytes([b])] for b in range(256)]
    return table


def read_ranks(path: str) -> Merges:
    """Merges of a rank file: one token in base64 and its rank a line. Any two tokens whose joined
    bytes are a token merge, with that token's rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, filter(bytes.strip, lines))}
    tokens = [b""] * (max(ranks.values()) + 1)
    pairs = {}
    for token, rank in ranks.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            if token[:cut] in ranks and token[cut:] in ranks:
                pairs[ranks[token[:cut]], ranks[token[cut:]]] = (rank, rank)
    merges = _merges(pairs, tokens)
    text = {x: i for x, i in ranks.items() if _is_text(x)}
    _, counts = merge(pa.array([x.decode() for x in text]), merges)
    merges.whole = {x: i for (x, i), n in zip(text.items(), counts, strict=True) if n != 1}
    return merges


def _is_text(token: bytes) -> bool:
    try:
        return bool(token.decode())
    except UnicodeDecodeError:
        return False


def read_merge_list(path: str) -> tuple[Merges, list[str]]:
    """Merges of a byte-level vocabulary in JSON, and its special tokens.

    The file spells bytes as printable characters: printable Latin-1 ones as themselves, the other
    68 as the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelt = {chr(b): b for b in printable}
    spelt |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in spelt.values())}
    special = [x["content"] for x in whole["added_tokens"]]
    ids = whole["model"]["vocab"]
    tokens = [b""] * (max(ids.values()) + 1)
    for name, i in ids.items():
        tokens[i] = name.encode() if name in special else bytes(spelt[c] for c in name)
    merges = (x.split(" ") if isinstance(x, str) else x for x in whole["model"]["merges"])
    pairs = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
    return _merges(pairs, tokens), special


def merge(words: pa.Array, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words (strings), joined, and the number of ids of each word."""
    data, offsets = text_arrays.utf8(words)
    size = np.diff(offsets)
    apart = size > LONG_WORD
    if merges.whole:
        apart |= pc.is_in(words, pa.array([x.decode() for x in merges.whole], words.type)).to_numpy(zero_copy_only=False)
    owners, sizes, symbols = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for i in np.flatnonzero(apart):
        word = data[offsets[i]:offsets[i + 1]].tobytes()
        symbols.append(np.array([merges.whole[word]], np.int32) if word in merges.whole else _merge_long(word, merges))
        owners.append(np.array([i]))
        sizes.append(np.array([len(symbols[-1])]))
    rest = np.flatnonzero(~apart & (size > 0))
    for at in range(0, len(rest), TOGETHER):
        chosen = rest[at:at + TOGETHER]
        inside = text_arrays.ragged(offsets[chosen], size[chosen])
        for part in _merge_short(chosen, size[chosen], merges.bytes_to_id[data[inside]], merges):
            for known, new in zip((owners, sizes, symbols), part, strict=True):
                known.append(new)
    owner, length, symbol = map(np.concatenate, (owners, sizes, symbols))
    order = np.argsort(owner)
    counts = np.zeros(len(words), np.int64)
    counts[owner] = length
    return symbol[text_arrays.ragged((np.cumsum(length) - length)[order], length[order])], counts


def _merge_short(owner: np.ndarray, size: np.ndarray, symbols: np.ndarray, merges: Merges):
    """Yields (word numbers, their sizes, their symbols) as words get done."""
    starts = np.cumsum(size) - size

    def looked_up(at: np.ndarray) -> np.ndarray:
        """Rank and place in the table of the pairs that begin at these positions, as one number."""
        found = merges.find(symbols[at], symbols[at + 1])
        return np.where(found < 0, _NONE, (merges.ranks[found] << 32) | found)

    last = np.zeros(len(symbols), bool)
    last[starts + size - 1] = True
    pairs = np.full(len(symbols), _NONE)
    pairs[~last] = looked_up(np.flatnonzero(~last))
    while len(owner):
        lowest = np.minimum.reduceat(pairs, starts)
        done = lowest == _NONE
        if done.any():
            stay = np.repeat(~done, size)
            yield owner[done], size[done], symbols[~stay]
            symbols, pairs, last = symbols[stay], pairs[stay], last[stay]
            owner, size, lowest = owner[~done], size[~done], lowest[~done]
            starts = np.cumsum(size) - size
            if not len(owner):
                break
        equal = np.flatnonzero(pairs == np.repeat(lowest, size))
        at = equal[np.searchsorted(equal, starts)]  # the leftmost lowest pair of each word
        symbols[at] = merges.results[lowest & 0xFFFFFFFF]
        last[at] = last[at + 1]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, pairs, last = symbols[stay], pairs[stay], last[stay]
        at = at - np.arange(len(at))
        size = size - 1
        starts = np.cumsum(size) - size
        pairs[at] = _NONE
        changed = np.concatenate([at[~last[at]], at[at > starts] - 1])
        pairs[changed] = looked_up(changed)


def _merge_long(word: bytes, merges: Merges) -> np.ndarray:
    symbols = merges.bytes_to_id[np.frombuffer(word, np.uint8)].tolist()
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    found = merges.find(np.array(symbols[:-1]), np.array(symbols[1:])).tolist()
    ranks, results = merges.ranks, merges.results
    heap = [(int(ranks[f]), i, symbols[i], symbols[i + 1], int(results[f])) for i, f in enumerate(found) if f >= 0]
    heapq.heapify(heap)
    known: dict[tuple[int, int], int] = {}

    def offer(i: int, j: int) -> None:
        pair = symbols[i], symbols[j]
        if pair not in known:
            known[pair] = int(merges.find(np.array([pair[0]]), np.array([pair[1]]))[0])
        if (f := known[pair]) >= 0:
            heapq.heappush(heap, (int(ranks[f]), i, *pair, int(results[f])))

    while heap:
        _, i, left, right, result = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
            continue
        symbols[i], symbols[j] = result, -1
        after[i] = after[j]
        if after[i] < len(symbols):
            before[after[i]] = i
            offer(i, after[i])
        if before[i] >= 0:
            offer(before[i], i)
    return np.array([s for s in symbols if s >= 0], np.int32)


def piece_column(text: Column) -> Column:
    """The pieces of a text that are merged separately, in order; null has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(PIECES), F.lit(0)), F.array().cast("array<string>"))


def distinct_pieces(values: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Offsets of each row's pieces, the batch's distinct pieces, and the distinct piece at each place."""
    offsets = values.offsets.to_numpy().astype(np.int64)
    coded = values.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    return offsets - offsets[0], coded.dictionary, coded.indices.to_numpy()
