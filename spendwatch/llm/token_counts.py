"""Count the byte-pair tokens of texts without producing the tokens.

A text's token count is the number of bytes it starts with minus the number of
merges the vocabulary's rules allow. Merging follows a heap of adjacent pairs
over a linked list of symbols: the pair with the lowest rank (leftmost on ties)
is merged next, so a run of n bytes costs O(n log n) however long it is.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

# The pieces within which byte-level merging happens, as published with the vocabulary.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode's white space. (Python's own \s adds the separators U+001C to U+001F.)
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
MEMO_ENTRIES = 300_000
MEMO_CHARS = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class MergeRules:
    """Merge rules over numbered symbols: 0 to 255 are the bytes, others the merged strings."""

    def __init__(self, merges: list[tuple[str, str]]):
        numbers = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, (left, right) in enumerate(merges):
            self.ranks[numbers[left] << 32 | numbers[right]] = rank
            self.merged.append(numbers.setdefault(left + right, len(numbers)))

    def count(self, symbols: list[int]) -> int:
        """How many merges the rules make in a piece of these symbols (which it uses up)."""
        rank_of, merged, n = self.ranks.get, self.merged, len(symbols)
        heap = []
        for i in range(n - 1):
            if (rank := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None:
                heap.append((rank, i))
        heapq.heapify(heap)
        after, before, count = list(range(1, n + 1)), list(range(-1, n - 1)), 0
        while heap:
            rank, left = heapq.heappop(heap)
            right = after[left]
            # A symbol that has been merged away is -1; a pair that has changed has another rank.
            if right >= n or rank_of(symbols[left] << 32 | symbols[right]) != rank:
                continue
            symbols[left], symbols[right] = merged[rank], -1
            after[left] = following = after[right]
            count += 1
            if following < n:
                before[following] = left
                if (rank := rank_of(symbols[left] << 32 | symbols[following])) is not None:
                    heapq.heappush(heap, (rank, left))
            if (earlier := before[left]) >= 0 and (rank := rank_of(symbols[earlier] << 32 | symbols[left])) is not None:
                heapq.heappush(heap, (rank, earlier))
        return count


class Memo(dict):
    """Remembers a function's results for short strings, in bounded memory.

    When half the entries are new, the older half is dropped, except for what
    has been asked for since.
    """

    def __init__(self, function: Callable[[str], int]):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, key: str) -> int:
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(key) <= MEMO_CHARS:
            if len(self) >= MEMO_ENTRIES // 2:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class TokenCounter:
    """Counts tokens as the byte-level vocabulary in a ``tokenizer.json`` gives them."""

    def __init__(self, merges: list[tuple[str, str]], specials: list[str]):
        self.rules = MergeRules(merges)
        self.pieces = regex.compile(PIECE_PATTERN)
        # White space and what follows it up to the next white space: no piece crosses these bounds.
        self.units = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.specials = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.piece_counts = Memo(self.count_piece)
        self.unit_counts = Memo(self.count_unit)

    @staticmethod
    def vocabulary(tokenizer_json: str) -> tuple[list[tuple[str, str]], list[str]]:
        """Merges, by rank, and special strings of a byte-level ``tokenizer.json`` text."""
        content = json.loads(tokenizer_json)
        merges = content["model"]["merges"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        return pairs, [t["content"] for t in content.get("added_tokens", [])]

    def count_piece(self, piece: str) -> int:
        symbols = list(piece.encode())
        return len(symbols) - self.rules.count(symbols)

    def count_unit(self, unit: str) -> int:
        return sum(map(self.piece_counts.__getitem__, self.pieces.findall(unit)))

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string counts as one token."""
        parts = self.specials.split(text) if self.specials else [text]
        return len(parts) - 1 + sum(sum(map(self.unit_counts.__getitem__, self.units.findall(p))) for p in parts)


def with_token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_path`` names a byte-level ``tokenizer.json`` that the driver can
    read; its merge rules (of the vocabulary's fixed size) are broadcast. A
    missing text counts as empty: 0 bytes and 0 tokens. Repeated rows and
    missing ids stay as they are; other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        merges, specials = TokenCounter.vocabulary(f.read())
    shared = docs.sparkSession.sparkContext.broadcast({"merges": merges, "specials": specials})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept in the worker's copy of the broadcast value, so later tasks start with its memo.
        if "counter" not in shared.value:
            shared.value["counter"] = TokenCounter(shared.value["merges"], shared.value["specials"])
        counter = shared.value["counter"]
        for batch in batches:
            n_bytes, n_tokens = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                n_bytes.append(len(text.encode()))
                n_tokens.append(counter.count(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=[id_col, "n_bytes", "n_tokens"],
            )

    schema = StructType([docs.schema[id_col], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return docs.select(id_col, text_col).mapInArrow(count, schema)
