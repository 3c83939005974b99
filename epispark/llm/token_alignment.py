"""Alignment of two tokenizers on the same texts, and the token pairs that overlap across the corpus.

Both tokenizers cut a text's bytes, so their tokens are compared by the byte
offsets where they end.  The shorter of a text's two lists of ends drives a
galloping search in the longer one: steps of doubling length from a likely
place, then a binary search between the last two.  Ends found in both lists cut
the text into groups; the difference of two neighbouring ranks is the range of
tokens that one token overlaps.  All texts of a block are searched at once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark.llm.rows import column, other_columns
from epispark.llm.tokens import buffers, row_blocks
from epispark.session import fresh_location, ship_package

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How the byte-level vocabulary expects texts to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 1 << 20
# The fast encoder keeps a stack over white space; texts with longer runs take the other one.
LONG_SPACE = re.compile(r"\s{1000}")
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# Words whose tokens a task remembers, and the longest of them.
KEPT_WORDS, KEPT_LETTERS = 1 << 18, 40
# Pairs that a task holds before it adds up equal ones.
PENDING_PAIRS = 1 << 21
# Pair counts of up to this many bytes are given to every executor; more are joined.
SHARED_BYTES = 96 << 20
IDS = T.ArrayType(T.IntegerType())
# Small row groups, as a task holds one in memory.
STORED_AS = {"compression": "zstd", "parquet.block.size": 16 << 20}
RESULTS = ("n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


class Vocabularies(NamedTuple):
    """Contents of the two tokenizer files: a byte-level BPE as JSON and a piece model."""

    first: bytes
    second: bytes


def read_vocabularies(folder: str | None = None) -> Vocabularies:
    """Read both files from a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Vocabularies(*[open(os.path.join(folder, name), "rb").read() for name in (FIRST_FILE, SECOND_FILE)])


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoders(dict):
    """Both tokenizers, the bytes of their tokens, and the packed ids of words met before.

    Neither tokenizer joins characters across a single space between words, so a
    text's tokens are those of its words, each with the space before it.
    """

    def __init__(self, files: Vocabularies):
        import sentencepiece
        import tiktoken
        super().__init__()
        letters = _byte_letters()
        spec = json.loads(files.first)
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.file = files.first
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=files.second)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.second_bytes = [bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                             for i, name in enumerate(names)]
        # With a piece that reaches into the next word, texts must be encoded whole.
        self.by_word = not any("▁" in name.lstrip("▁") for name in names)
        # The smallest numbers that hold all ids.
        self.kind = np.uint16 if max(len(self.first_bytes), len(names)) <= 1 << 16 else np.uint32
        self.code = np.dtype(self.kind).char
        self.first_sizes = np.array([len(t) for t in self.first_bytes], np.int64)

    def first(self, text: str) -> list[int]:
        return self.slow.encode(text, add_special_tokens=False).ids if LONG_SPACE.search(text) else self.fast.encode_ordinary(text)

    @cached_property
    def slow(self):
        from tokenizers import Tokenizer
        made = Tokenizer.from_str(self.file.decode())
        made.encode_special_tokens = True
        return made

    def __missing__(self, word: str) -> tuple[bytes, bytes] | None:
        """Packed ids of a space and the word, none where a tokenizer does not give back these bytes."""
        # A list of texts would start a pool of threads for every word.
        ids = self.first(" " + word), self.pieces.encode(word)
        whole = (" " + word).encode()
        same = all(b"".join(map(table.__getitem__, i)) == whole for table, i in zip((self.first_bytes, self.second_bytes), ids))
        found = tuple(np.array(i, self.kind).tobytes() for i in ids) if same else None
        if len(word) <= KEPT_LETTERS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = found
        return found

    def learn(self, words: set[str]) -> None:
        """Remember the packed ids of these words, encoded together: single calls take several times as long.

        Words that begin or end in white space would run into their neighbours and are left for later.
        """
        new = [w for w in words if w not in self and 0 < len(w) <= KEPT_LETTERS and not w[0].isspace() and not w[-1].isspace()]
        if len(self) + len(new) > KEPT_WORDS:
            self.clear()
            new = [w for w in words if 0 < len(w) <= KEPT_LETTERS and not w[0].isspace() and not w[-1].isspace()][:KEPT_WORDS]
        if not new:
            return
        whole = [(" " + w).encode() for w in new]
        first = np.array(self.fast.encode_ordinary(" " + " ".join(new)), self.kind)
        ends, bounds = np.cumsum(self.first_sizes[first]), np.cumsum([len(w) for w in whole])
        last = np.searchsorted(ends, bounds)
        if last[-1] >= len(ends) or (ends[last] != bounds).any():
            return
        size, data = first.itemsize, first.tobytes()
        start = 0
        for word, own, end, ids in zip(new, whole, ((last + 1) * size).tolist(), self.pieces.encode(new, num_threads=1)):
            same = b"".join(map(self.second_bytes.__getitem__, ids)) == own
            self[word] = (data[start:end], array(self.code, ids).tobytes()) if same else None
            start = end

    def packed(self, text: str | None) -> tuple[bytes, bytes]:
        """Packed ids of a space and the text; none for an empty text and where a tokenizer changes it."""
        return self.packed_texts([text])[0]

    def packed_texts(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """``packed`` for each of the texts."""
        split = [(BETWEEN_WORDS.split(text) if self.by_word else [text]) if text else [] for text in texts]
        if self.by_word:
            self.learn(set(chain.from_iterable(split)))
        out = []
        for words in split:
            found = [self[word] for word in words]
            out.append((b"", b"") if None in found else (b"".join([f[0] for f in found]), b"".join([f[1] for f in found])))
        return out


@lru_cache(maxsize=1)
def _encoders(files: Vocabularies) -> Encoders:
    return Encoders(files)


@lru_cache(maxsize=1)
def _token_sizes(files: Vocabularies) -> tuple[np.ndarray, np.ndarray]:
    made = _encoders(files)
    return tuple(np.array([len(t) for t in table], np.int64) for table in (made.first_bytes, made.second_bytes))


def encode_with_both(docs: DataFrame, files: Broadcast, text: str = "text") -> DataFrame:
    """Replace the text by ``first_ids`` and ``second_ids``, its tokens under both vocabularies.

    Ids are packed as 16-bit numbers, or 32-bit ones for large vocabularies,
    which takes less room than arrays; ``aligned_groups`` gives them as such.
    Null and empty texts, and those that a tokenizer changes, have no tokens.
    Whole texts are encoded; other columns and repeated rows stay.
    """
    kept = other_columns(docs, [text, "first_ids", "second_ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = _encoders(files.value)
        for batch in batches:
            texts = batch.column(len(kept))
            for rows in row_blocks(buffers(texts)[1], BLOCK_BYTES):
                pairs = made.packed_texts(texts[rows.start:rows.stop].to_pylist())
                lists = [pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*batch.slice(rows.start, len(pairs)).columns[:-1], *lists],
                                                 [*batch.schema.names[:-1], "first_ids", "second_ids"])

    rows = docs.select(*[column(c).alias(f"c{i}") for i, c in enumerate(kept)], column(text).alias("body"))
    schema = rows.drop("body").schema.add("first_ids", "binary").add("second_ids", "binary")
    return rows.mapInArrow(encode, schema).toDF(*kept, "first_ids", "second_ids")


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Index of the first of the rising ``ends`` that is not below each wanted value, searched from ``start``."""
    low, high, step = start.copy(), start.copy(), 1
    ahead = np.flatnonzero(ends[high] < wanted)
    behind = np.flatnonzero((low > 0) & (ends[low - 1] >= wanted))
    while len(ahead):
        low[ahead] = high[ahead] + 1
        high[ahead] = np.minimum(high[ahead] + step, len(ends) - 1)
        ahead, step = ahead[ends[high[ahead]] < wanted[ahead]], step * 2
    step = 1
    while len(behind):
        high[behind] = low[behind] - 1
        low[behind] = np.maximum(low[behind] - step, 0)
        behind = behind[(low[behind] > 0) & (ends[low[behind] - 1] >= wanted[behind])]
        step *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = ends[middle] < wanted[open_]
        low[open_] = np.where(below, middle + 1, low[open_])
        high[open_] = np.where(below, high[open_], middle)
        open_ = open_[low[open_] < high[open_]]
    return low


class Overlaps(NamedTuple):
    """Tokens of some texts matched by bytes: links, and where groups end in both lists."""

    first: np.ndarray
    second: np.ndarray
    first_cuts: np.ndarray
    second_cuts: np.ndarray


def _overlaps_of(short: np.ndarray, long: np.ndarray, short_of: np.ndarray, long_of: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and cuts, given token sizes and each text's range of tokens in both lists."""
    ends, others = np.cumsum(short), np.cumsum(long)
    n_short, n_long = np.diff(short_of), np.diff(long_of)
    # A token's likely rank grows with its own over the text.
    within = np.arange(len(ends)) - np.repeat(short_of[:-1], n_short)
    start = np.repeat(long_of[:-1], n_short) + within * np.repeat(n_long, n_short) // np.repeat(n_short, n_short)
    rank = gallop(ends, others, start)
    common = others[rank] == ends
    first = np.concatenate([[0], (rank + common)[:-1]])
    width = rank - first + 1
    at = np.repeat(np.arange(len(ends)), width)
    reach = np.arange(len(at)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(first, width)
    cuts = np.flatnonzero(common)
    return at, reach, cuts + 1, rank[cuts] + 1


def overlaps(first: np.ndarray, second: np.ndarray, first_of: np.ndarray, second_of: np.ndarray) -> Overlaps:
    """Match the tokens of several texts, given their sizes in bytes and where each text's tokens begin and end."""
    parts = []
    shorter = np.diff(first_of) <= np.diff(second_of)
    for chosen, swap in ((np.flatnonzero(shorter), False), (np.flatnonzero(~shorter), True)):
        a, a_of, b, b_of = (second, second_of, first, first_of) if swap else (first, first_of, second, second_of)
        n_a, n_b = np.diff(a_of)[chosen], np.diff(b_of)[chosen]
        if not n_a.sum():
            continue
        own = [np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b)]
        at = [np.arange(o[-1]) + np.repeat(of[:-1][chosen] - o[:-1], n) for o, of, n in zip(own, (a_of, b_of), (n_a, n_b))]
        i, j, cut_i, cut_j = _overlaps_of(a[at[0]], b[at[1]], *own)
        found = [at[0][i], at[1][j], at[0][cut_i - 1] + 1, at[1][cut_j - 1] + 1]
        parts.append([found[1], found[0], found[3], found[2]] if swap else found)
    return Overlaps(*[np.sort(np.concatenate(x)) if k > 1 else np.concatenate(x) for k, x in enumerate(zip(*parts))]
                    if parts else [np.zeros(0, np.int64)] * 4)


class Matched(NamedTuple):
    """A block of encoded texts: token ids, the texts' bounds, and their overlaps."""

    rows: slice
    first: np.ndarray
    second: np.ndarray
    first_of: np.ndarray
    second_of: np.ndarray
    found: Overlaps


def _unpacked(ids: pa.BinaryArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column, and where each row's begin and end."""
    _, offsets, data = ids.buffers()
    offsets = np.frombuffer(offsets, np.int32)[ids.offset:ids.offset + len(ids) + 1].astype(np.int64)
    size = np.dtype(kind).itemsize
    values = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return values.view(kind), (offsets - offsets[0]) // size


def _matched(first: pa.BinaryArray, second: pa.BinaryArray, files: Vocabularies) -> Iterator[Matched]:
    (a, a_of), (b, b_of) = (_unpacked(ids, _encoders(files).kind) for ids in (first, second))
    sizes = _token_sizes(files)
    for rows in row_blocks(a_of, BLOCK_BYTES // 4):
        own_a, own_b = a_of[rows.start:rows.stop + 1], b_of[rows.start:rows.stop + 1]
        x, y = a[own_a[0]:own_a[-1]], b[own_b[0]:own_b[-1]]
        own_a, own_b = own_a - own_a[0], own_b - own_b[0]
        yield Matched(rows, x, y, own_a, own_b, overlaps(sizes[0][x], sizes[1][y], own_a, own_b))


def _pairs(block: Matched, n_second: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and pair number of every link."""
    row = np.searchsorted(block.first_of, block.found.first, "right") - 1
    return row, block.first[block.found.first].astype(np.int64) * n_second + block.second[block.found.second]


def _added(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate(pairs), return_inverse=True)
    return keys, np.bincount(where, np.concatenate(counts), len(keys)).astype(np.int64)


def pair_counts(encoded: DataFrame, files: Broadcast) -> DataFrame:
    """For every pair of tokens that overlap somewhere: in how many texts they do.

    Columns ``first_id``, ``second_id``, ``n`` and ``best`` (no other partner of
    the first token is in more texts; ties all count).
    """
    n_second = len(_token_sizes(files.value)[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, pending = [], [], 0
        for batch in batches:
            for block in _matched(batch.column(0), batch.column(1), files.value):
                row, pair = _pairs(block, n_second)
                once = np.unique(row * (1 << 40) + pair) if len(row) else pair
                keys, n = np.unique(once % (1 << 40), return_counts=True)
                pairs.append(keys)
                counts.append(n)
                pending += len(keys)
                if pending > PENDING_PAIRS:
                    keys, n = _added(pairs, counts)
                    pairs, counts, pending = [keys], [n], 0
                    if len(keys) > PENDING_PAIRS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["pair", "n"])
                        pairs, counts = [], []
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _added(pairs, counts)], ["pair", "n"])

    totals = encoded.select("first_ids", "second_ids").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    totals = totals.select(F.expr(f"pair div {n_second}").cast("int").alias("first_id"), (F.col("pair") % n_second).cast("int").alias("second_id"), "n")
    most = totals.groupBy("first_id").agg(F.max("n").alias("most"))
    return totals.join(most, "first_id").select("first_id", "second_id", "n", (F.col("n") == F.col("most")).alias("best"))


@lru_cache(maxsize=1)
def _written(files: Vocabularies) -> tuple[list[bytes], int]:
    """Every id as text, followed by a comma or, where its group's side ends, by ``|`` or ``;``; and the second list's start."""
    sizes = _token_sizes(files)
    return [f"{i}{end}".encode() for size, mark in zip(sizes, "|;") for i in range(len(size)) for end in (",", mark)], 2 * len(sizes[0])


def _group_texts(block: Matched, files: Vocabularies) -> Iterator[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    table, second_start = _written(files)
    cuts = [np.concatenate([[0], c]) for c in (block.found.first_cuts, block.found.second_cuts)]
    codes = np.zeros(len(block.first) + len(block.second), np.int64)
    for ids, own, other, start in ((block.first, cuts[0], cuts[1][:-1], 0), (block.second, cuts[1], cuts[0][1:], second_start)):
        last = np.zeros(len(ids), np.int64)
        last[own[1:] - 1] = 1
        codes[np.arange(len(ids)) + np.repeat(other, np.diff(own))] = 2 * ids.astype(np.int64) + last + start
    bounds = block.first_of + block.second_of
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield b"".join(map(table.__getitem__, codes[a:b].tolist()))[:-1]


def aligned_groups(encoded: DataFrame, files: Broadcast) -> DataFrame:
    """Replace the ids by ``groups``: the shortest runs of tokens that cover the same bytes under both vocabularies."""
    kept = other_columns(encoded, ["first_ids", "second_ids", "groups"])

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _matched(*batch.columns[-2:], files.value):
                found = block.found
                sides = [pa.ListArray.from_arrays(pa.array(np.append(0, cuts), pa.int32()), pa.array(ids.astype(np.int32)))
                         for cuts, ids in ((found.first_cuts, block.first), (found.second_cuts, block.second))]
                ends = np.searchsorted(found.first_cuts, block.first_of, "right")
                groups = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["first", "second"]))
                part = batch.slice(block.rows.start, len(groups))
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], groups], [*part.schema.names[:-2], "groups"])

    rows = encoded.select(*[column(c).alias(f"c{i}") for i, c in enumerate(kept)], "first_ids", "second_ids")
    schema = rows.drop("first_ids", "second_ids").schema.add("groups", T.ArrayType(T.StructType().add("first", IDS).add("second", IDS)))
    return rows.mapInArrow(group, schema).toDF(*kept, "groups")


def _shared_counts(counts: DataFrame, n_second: int) -> Broadcast:
    """Sorted pair numbers, and for each twice its count, plus 1 if it is its first token's best."""
    table = counts.select((F.col("first_id").cast("long") * n_second + F.col("second_id")).alias("pair"), "n", "best").toArrow().to_pandas()
    table = table.sort_values("pair")
    return counts.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(), np.append(table["n"].to_numpy() * 2 + table["best"].to_numpy(), 0)))


def _added_sums(block: Matched, sums: list[np.ndarray], shared: tuple[np.ndarray, np.ndarray], n_second: int) -> list[np.ndarray]:
    """``n_best`` and ``count_sum`` of a block's texts with what these pair counts contribute."""
    keys, values = shared
    row, pair = _pairs(block, n_second)
    order = np.argsort(pair)
    row, pair = row[order], pair[order]
    at = np.searchsorted(keys, pair)
    value = np.where(np.append(keys, -1)[at] == pair, values[at], 0)
    sums = [s.copy() for s in sums]
    np.add.at(sums[0], row, value & 1)
    np.add.at(sums[1], row, value >> 1)
    return sums


def _with_sums(encoded: DataFrame, counts: DataFrame, files: Broadcast) -> DataFrame:
    """Add what these pair counts contribute to every text's ``n_best`` and ``count_sum``."""
    n_second = len(_token_sizes(files.value)[1])
    shared = _shared_counts(counts, n_second)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _matched(*batch.columns[-4:-2], files.value):
                part = batch.slice(block.rows.start, len(block.first_of) - 1)
                sums = _added_sums(block, [c.to_numpy() for c in part.columns[-2:]], shared.value, n_second)
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], *map(pa.array, sums)], part.schema.names)

    return encoded.mapInArrow(add, encoded.schema)


def alignment_report(encoded: DataFrame, counts: DataFrame, files: Broadcast) -> DataFrame:
    """Replace the ids by figures of the alignment.

    ``n_first`` and ``n_second`` tokens, ``n_groups``, ``n_links`` (overlapping
    occurrences), ``n_best`` (links whose pair is the first token's most common
    one), ``count_sum`` (texts holding a link's pair, over all links) and
    ``groups_sha256`` (digest of the groups; empty without tokens).

    The pair counts grow with the vocabularies, not with the texts.  They are
    given to the executors in parts of at most ``SHARED_BYTES``, one after the other.
    """
    kept = other_columns(encoded, ["first_ids", "second_ids", *RESULTS])
    rows = encoded.select(*[column(c).alias(f"c{i}") for i, c in enumerate(kept)], "first_ids", "second_ids",
                          F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    parts = counts.count() * 16 // SHARED_BYTES + 1
    dealt = [counts.where(F.pmod(F.hash("first_id", "second_id"), F.lit(parts)) == part) for part in range(parts)]
    for some in dealt[1:]:
        rows = _with_sums(rows, some, files)
    n_second = len(_token_sizes(files.value)[1])
    shared = _shared_counts(dealt[0], n_second)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _matched(*batch.columns[-4:-2], files.value):
                n = len(block.first_of) - 1
                links = np.bincount(np.searchsorted(block.first_of, block.found.first, "right") - 1, minlength=n)
                groups = np.diff(np.searchsorted(block.found.first_cuts, block.first_of, "right"))
                digests = [sha256(t).hexdigest() if t else "" for t in _group_texts(block, files.value)]
                part = batch.slice(block.rows.start, n)
                sums = _added_sums(block, [c.to_numpy() for c in part.columns[-2:]], shared.value, n_second)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-4], *[pa.array(x, pa.int64()) for x in (np.diff(block.first_of), np.diff(block.second_of), groups, links)],
                     *map(pa.array, sums), pa.array(digests, pa.string())], [*part.schema.names[:-4], *RESULTS])

    schema = rows.drop("first_ids", "second_ids", "n_best", "count_sum").schema
    for name in RESULTS:
        schema = schema.add(name, "string" if name == "groups_sha256" else "long")
    return rows.mapInArrow(report, schema).toDF(*kept, *RESULTS)


def align_tokenizers(docs: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """``alignment_report`` of every text; ``folder`` holds the tokenizer files.

    Texts are encoded once: their ids are stored in the session's shared folder
    and read from there for the counts and the report.
    """
    ship_package(docs.sparkSession)
    files = docs.sparkSession.sparkContext.broadcast(read_vocabularies(folder))
    stored = fresh_location(docs.sparkSession, "token_ids")
    encode_with_both(docs, files, text).write.options(**STORED_AS).parquet(stored)
    encoded = docs.sparkSession.read.parquet(stored)
    return alignment_report(encoded, pair_counts(encoded, files).checkpoint(), files)
