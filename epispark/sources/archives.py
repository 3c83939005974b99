"""Yearly ZIP archives of bulletins: list and extract their members.

Each archive is one row; opening it is a per-row ``zipfile`` call inside a
``mapInPandas`` or ``mapInArrow`` step, so archives are spread over tasks as the
table's partitions are.  An archive that is not a readable ZIP, or whose
member list cannot be read in full, never stops the others: it yields a
single row flagged ``ok = false``.
"""

from __future__ import annotations

import lzma
import zipfile
import zlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from epispark.session import ship_package
from epispark.sources.bulletins import spread

LISTING_SCHEMA = "path string, member string, size bigint, ok boolean"
MEMBER_COLUMNS = ["path", "member", "content", "ok", "error"]
# Unpacked bytes after which a task hands on its members.
OUTPUT_BYTES = 1 << 20
MEMBER_SCHEMA = "path string, member string, content binary, ok boolean, error string"
MEMBER_TYPES = [pa.string(), pa.string(), pa.binary(), pa.bool_(), pa.string()]


def _open(content) -> zipfile.ZipFile:
    archive = zipfile.ZipFile(pa.BufferReader(content))
    archive.infolist()
    return archive


def _list_members(batches):
    for pdf in batches:
        paths, members, sizes, oks = [], [], [], []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                infos = [(i.filename, i.file_size) for i in _open(content).infolist()]
            except (zipfile.BadZipFile, OSError, EOFError, ValueError, TypeError):
                paths.append(path)
                members.append(None)
                sizes.append(None)
                oks.append(False)
                continue
            for name, size in infos:
                paths.append(path)
                members.append(name)
                sizes.append(size)
                oks.append(True)
        if paths:
            yield pd.DataFrame({"path": paths, "member": members,
                                "size": pd.array(sizes, dtype="Int64"), "ok": oks})


def list_members(archives: DataFrame) -> DataFrame:
    """One row per member of each readable archive; one ``ok=false`` row per bad archive."""
    ship_package(archives.sparkSession)
    return spread(archives.select("path", "content")).mapInPandas(_list_members, LISTING_SCHEMA)


def _extractor(suffix: str, carried: list[str]):
    def members(path, blob):
        """(member, content, ok, error) of one archive, unpacked one by one."""
        try:
            archive = _open(blob)
            infos = [i for i in archive.infolist() if not i.is_dir() and i.filename.endswith(suffix)]
        except (zipfile.BadZipFile, OSError, EOFError, ValueError, TypeError):
            yield path, None, None, False, "archive"
            return
        for info in infos:
            try:
                yield path, info.filename, archive.read(info), True, None
            except (zipfile.BadZipFile, OSError, EOFError, ValueError,
                    NotImplementedError, RuntimeError, zlib.error, lzma.LZMAError):
                yield path, info.filename, None, False, "member"

    def handed_on(rows, types):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], MEMBER_COLUMNS + carried)

    def extract(batches):
        for batch in batches:
            # Archives are read where Arrow holds them, as a copy would take as much memory again.
            packed = pa.record_batch(batch)
            types = MEMBER_TYPES + [packed.schema.field(c).type for c in carried]
            rows, size = [], 0
            for path, blob, *own in zip(*[packed[c] for c in ["path", "content", *carried]]):
                for row in members(path, blob.as_buffer()):
                    rows.append((*row, *own))
                    size += len(row[2] or b"")
                    if size >= OUTPUT_BYTES:
                        yield handed_on(rows, types)
                        rows, size = [], 0
            if rows:
                yield handed_on(rows, types)
    return extract


def extract_members(archives: DataFrame, suffix: str = ".csv", carried: list[str] | None = None) -> DataFrame:
    """Members whose name ends in ``suffix`` (case-sensitive), with their bytes.

    ``ok`` is false with error 'archive' for an archive that cannot be opened
    (one row, member null) and 'member' for a member that cannot be read.
    ``carried`` names columns of the archive that its members keep.
    """
    carried = list(carried or [])
    ship_package(archives.sparkSession)
    schema = ", ".join([MEMBER_SCHEMA, *(f"{c} {archives.schema[c].dataType.simpleString()}" for c in carried)])
    return spread(archives.select("path", "content", *carried)).mapInArrow(_extractor(suffix, carried), schema)
