"""Exact removal of repeated text across documents, keeping the first copy.

Every string of ``LENGTH`` bytes is filed under the smallest hash among the
short byte groups inside it, so equal strings meet wherever they occur, and the
strings of neighbouring positions mostly travel as one piece.  Of the texts read
together, only the first to hold a string sends it, so that a passage in many
documents reaches its meeting place once per block and not once per document.
Where pieces meet, the suffixes whose first ``LENGTH`` bytes share a hash are
sorted, and the previous and the next one of a smaller document give each its
longest match with an earlier text.  Where that covers ``LENGTH`` bytes, the
text is a later copy and goes.  Suffixes are cut at ``LENGTH``, as a longer match
is a row of overlapping ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epispark.llm.rows import broadcast_if_small, column
from epispark.llm.tokens import BYTE_CODES, buffers, contains, mixed, powers, row_blocks
from epispark.session import ship_package

LENGTH, GROUP = 50, 12
# Bytes of text whose pieces share one task's group; the number of groups follows the input.
BUCKET_BYTES = 1 << 21
BLOCK_BYTES = 1 << 21
# Strings put in order at a time.
SORTED_STRINGS = 1 << 17
TABLE_BITS = 22
# Documents without an id come after all others.
NO_ID = np.iinfo(np.int64).max


def _compressed(raw: bytes) -> bytes:
    return pa.Codec("zstd", 3).compress(raw, asbytes=True)


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def _window_hashes(data: np.ndarray, size: int, at: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash of the ``size`` consecutive bytes at each of the positions."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mixed((sums[size:][at] - sums[:-size][at]) * down[:len(sums) - size][at])


def _shared_with_smaller(docs: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the nearest one before it of a smaller document.

    ``shared`` holds what each suffix shares with the one right before it.  All
    suffixes search at once, each jumping on from where its candidate's own search stands.
    """
    at, reach = np.arange(len(docs)) - 1, shared.copy()
    searching = np.arange(1, len(docs))
    searching = searching[docs[at[searching]] >= docs[searching]]
    while len(searching):
        candidate = at[searching]
        reach[searching] = np.minimum(reach[searching], reach[candidate])
        at[searching] = at[candidate]
        searching = searching[at[searching] >= 0]
        searching = searching[docs[at[searching]] >= docs[searching]]
    return np.where(at >= 0, reach, 0)


def longest_previous_factors(docs: np.ndarray, string: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """How many of its bytes each suffix shares with one of an earlier document, up to the width given.

    Suffix ``i`` begins with ``strings[string[i]]``, and each string begins one at
    least.  In suffix order, the longest such match is with the previous or the
    next suffix of a smaller document.
    """
    width = strings.shape[1]
    order = np.lexsort(strings.view(">u8").reshape(len(strings), -1).T[::-1])
    text = strings[order]
    differs = text[1:] != text[:-1]
    common = np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), width))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    suffixes = np.lexsort((docs, place[string]))
    doc, place = docs[suffixes], place[string][suffixes]
    shared = np.where(np.append(True, place[1:] != place[:-1]), common[place], width)
    before = _shared_with_smaller(doc, shared)
    after = _shared_with_smaller(doc[::-1], np.append(0, shared[:0:-1]))[::-1]
    out = np.zeros(len(docs), np.int64)
    out[suffixes] = np.maximum(before, after)
    return out


def _repeats(data: np.ndarray, at: np.ndarray, owner: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which of the strings that start at ``at`` an earlier document holds too; ``docs[owner]`` are their documents."""
    hashes = _window_hashes(data, LENGTH, at)
    ranked = np.sort(hashes)
    again = ranked[1:][ranked[1:] == ranked[:-1]]
    # A table of their first bits leaves few others to look up.
    bits = np.zeros(1 << TABLE_BITS, bool)
    bits[again >> np.uint64(64 - TABLE_BITS)] = True
    maybe = np.flatnonzero(bits[hashes >> np.uint64(64 - TABLE_BITS)])
    maybe = maybe[contains(again, hashes[maybe])]
    maybe = maybe[np.argsort(hashes[maybe])]
    ranked = hashes[maybe]
    found = np.zeros(len(at), bool)
    # Equal strings have equal hashes, so they are never in different slices.
    ends = np.append(np.flatnonzero(ranked[1:] != ranked[:-1]) + 1, len(maybe))
    first = 0
    while first < len(maybe):
        last = int(ends[np.searchsorted(ends, min(first + SORTED_STRINGS, len(maybe)))])
        some = maybe[first:last]
        text = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at[some]]
        # One string for each hash, unless different ones share it.
        head = np.append(True, ranked[first + 1:last] != ranked[first:last - 1])
        string = np.cumsum(head) - 1
        if (text != text[head][string]).any():
            head, string = np.ones(len(some), bool), np.arange(len(some))
        strings = np.zeros((int(head.sum()), -(-LENGTH // 8) * 8), np.uint8)
        strings[:, :LENGTH] = text[head]
        found[some] = longest_previous_factors(docs[owner[some]], string, strings) >= LENGTH
        first = last
    return found


def _runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of every run of consecutive positions."""
    gap = np.diff(positions) > 1
    return positions[np.append(True, gap)[:len(positions)]], positions[np.append(gap, True)[:len(positions)]]


def pieces(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split the strings of LENGTH bytes of some texts into those to send and those known to be repeated.

    Returns row, start, end and filing hash of the pieces to send, then row,
    start and end of the spans that an earlier one of these texts holds.
    """
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64), none, none, none
    least = _rolling_min(_window_hashes(data, GROUP, slice(None)), LENGTH - GROUP + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    sent = np.arange(len(least)) + LENGTH <= offsets[row + 1]
    at = np.flatnonzero(sent)
    known = at[_repeats(data, at, row[at], docs)]
    sent[known] = False
    change = np.ones(len(least), bool)
    change[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | ~sent[:-1]
    first = np.flatnonzero(change & sent)
    ends = np.flatnonzero(sent & np.append(change[1:] | ~sent[1:], True)) + LENGTH
    start, last = _runs(known)
    return row[first], first, ends, least[first], row[start], start, last + LENGTH


def _spans_of(payloads: Iterator[bytes], known: Iterator[bytes]) -> pd.DataFrame:
    """Repeated spans among the pieces that meet here, and the ``known`` ones that came along."""
    columns: list[list[np.ndarray]] = [[], [], [], [], []]
    for payload in payloads:
        size, n = (int(x) for x in np.frombuffer(payload, "<i8", 2))
        raw = pa.decompress(payload[16:], size, "zstd", asbytes=True)
        columns[0].append(np.cumsum(np.frombuffer(raw, "<i8", n)))
        for i in (1, 2, 3):
            columns[i].append(np.frombuffer(raw, "<i4", n, 8 * n + 4 * n * (i - 1)))
        columns[4].append(np.frombuffer(raw, np.uint8, -1, 20 * n))
    doc, mark, start, sizes, data = [np.concatenate(c) for c in columns]
    spans = [np.frombuffer(k, "<i8").reshape(4, -1) for k in known if k]
    if len(data):
        counts = sizes.astype(np.int64) - LENGTH + 1
        owner = np.repeat(np.arange(len(doc)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = (np.cumsum(sizes, dtype=np.int64) - sizes)[owner] + within
        # Pieces lie end to end, so positions of different ones never touch.
        first, last = _runs(at[_repeats(data, at, owner, doc)])
        own = owner[np.searchsorted(at, first)]
        ahead = start[own] - (np.cumsum(sizes, dtype=np.int64) - sizes)[own]
        spans.append(np.stack([doc[own], mark[own], first + ahead, last + ahead + LENGTH]))
    return pd.DataFrame(np.concatenate(spans, axis=1).T if spans else np.zeros((0, 4), np.int64), columns=["doc", "mark", "from", "to"])


def repeated_spans(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Byte spans (doc, mark, from, to) of every text that also occur in a document with a smaller id."""
    total = docs.agg(F.sum(F.octet_length(column(text)).cast("long"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(2))
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            marks = batch.column(1).to_numpy()
            for rows in row_blocks(offsets, BLOCK_BYTES):
                own = offsets[rows.start:rows.stop + 1]
                part, own = data[own[0]:own[-1]], own - own[0]
                row, start, end, key, known_row, known_start, known_end = pieces(part, own, ids[rows])
                bucket = (mixed(key) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
                made: list[tuple[int, bytes, bytes]] = []
                # Known spans go along with one of the groups, a different one for each block.
                carrier = int(ids[rows.start]) % len(groups)
                known = np.stack([ids[rows][known_row], marks[rows][known_row], known_start - own[known_row],
                                  known_end - own[known_row]]).astype("<i8").tobytes()
                for i, group in enumerate(groups):
                    # Column by column, ids as steps: a quarter of the bytes of plain rows once compressed.
                    raw = b"".join([np.diff(ids[rows][row[group]], prepend=0).astype("<i8").tobytes(),
                                    marks[rows][row[group]].astype("<i4").tobytes(),
                                    (start[group] - own[row[group]]).astype("<i4").tobytes(),
                                    (end[group] - start[group]).astype("<i4").tobytes(),
                                    *[part[a:b].tobytes() for a, b in zip(start[group], end[group])]])
                    made.append((int(bucket[group[0]]) if len(group) else 0,
                                 np.array([len(raw), len(group)], "<i8").tobytes() + _compressed(raw), known if i == carrier else b""))
                yield pa.RecordBatch.from_arrays([pa.array([m[0] for m in made], pa.int64()), pa.array([m[1] for m in made], pa.binary()),
                                                  pa.array([m[2] for m in made], pa.binary())], ["bucket", "payload", "known"])

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        return _spans_of(group["payload"], group["known"])

    return (docs.select(column(doc_id).cast("long"), F.hash(column(text)), column(text))
            .mapInArrow(deal, "bucket long, payload binary, known binary")
            .groupBy("bucket").applyInPandas(meet, "doc long, mark int, `from` long, `to` long"))


def _joined(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["from"].alias("from"), F.greatest(last["to"], span["to"]).alias("to"))
        return F.when(last["to"] >= span["from"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast("array<struct<from: long, to: long>>"), add)


def remove_repeated_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the sizes of what is removed and the bytes that stay.

    Columns: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary, as a
    cut may fall inside a character).  Ids are integers.  Null and empty texts
    have no bytes; texts shorter than ``LENGTH`` stay whole; rows of one id
    never remove each other's text, and rows without an id come last.
    """
    ship_package(docs.sparkSession)
    # Few spans are taken to where the texts are read, so that only many of them make texts travel.
    spans = broadcast_if_small(repeated_spans(docs, doc_id, text).groupBy("doc", "mark")
                               .agg(_joined(F.sort_array(F.collect_set(F.struct("from", "to")))).alias("spans")).checkpoint())
    texts = docs.select(column(doc_id).alias("doc_id"), F.coalesce(column(doc_id).cast("long"), F.lit(int(NO_ID))).alias("doc"),
                        F.hash(column(text)).alias("mark"), column(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, found in zip(batch.column(1), batch.column(2)):
                body = (body.as_py() or "").encode()
                parts, end, n = [], 0, 0
                for a, b in sorted((s["from"], s["to"]) for s in found.as_py() or []):
                    if a > end or not n:
                        parts.append(body[end:a])
                        n += 1
                    end = max(end, b)
                kept = b"".join(parts) + body[end:]
                rows.append((len(body), len(body) - len(kept), n, kept))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (texts.join(spans, ["doc", "mark"], "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))
