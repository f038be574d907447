"""Raw receiver log decoding as a distributed scan.

Input is a listing of files: ``path`` and ``length``, and ``content`` where the
listing holds the files themselves. A log may have any size, as no task holds
one whole. It is cut into parts between records: an unzipped log on disk into
byte ranges, which the tasks open on their own, any other log while it streams
through one task. The parts are dealt over all tasks and decoded with NumPy
record layouts (no per-record Python).

Formats:

* v325: 96-byte little-endian records, no header, three bands and a position;
* v326: 128-byte header (GPS week as int32 at byte 56), then 64-byte records;
* v324: whitespace-separated text, one record per non-blank line;
* ``.bin.zip``: a zip holding one member named as the archive without ``.zip``.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARCHIVE_PREFIX = "file:///archive/raw/"
KNOWN_VERSIONS = (324, 325, 326)
#: About so many bytes of a log are read, sent and decoded at a time.
PART_BYTES = 8 << 20

# 96-byte v325 record: field, little-endian type, byte offset.
V325_LAYOUT = [
    ("week", "<i4", 0), ("towe", "<f4", 4), ("leap", "u1", 8), ("cons", "u1", 9),
    ("sats", "u1", 10), ("svid", "u1", 11), ("elev", "i1", 12), ("azim", "<i4", 16),
    ("snr1", "u1", 20), ("snr2", "u1", 21), ("snr3", "u1", 22),
    ("pst1", "u1", 23), ("pst2", "u1", 24), ("pst3", "u1", 25),
    ("rst1", "u1", 26), ("rst2", "u1", 27), ("rst3", "u1", 28),
    ("cph1", "<f8", 32), ("cph2", "<f8", 40), ("cph3", "<f8", 48),
    ("rng1", "<f8", 56), ("rng2", "<f8", 64), ("rng3", "<f8", 72),
    ("lon", "<f4", 80), ("lat", "<f4", 84), ("hei", "<f4", 88),
]
V325_SIZE = 96

# 64-byte v326 record after a 128-byte header.
V326_LAYOUT = [
    ("towe", "<f4", 0), ("cons", "u1", 4), ("sats", "u1", 5), ("svid", "u1", 6),
    ("elev", "i1", 7), ("azim", "<i4", 8), ("snr1", "u1", 12), ("snr2", "u1", 13),
    ("pst1", "u1", 14), ("pst2", "u1", 15), ("rst1", "u1", 16), ("rst2", "u1", 17),
    ("cph1", "<f8", 24), ("cph2", "<f8", 32), ("rng1", "<f8", 40), ("rng2", "<f8", 48),
    ("lck1", "<i4", 56), ("lck2", "<i4", 60),
]
V326_SIZE = 64
V326_HEADER = 128
V326_WEEK_OFFSET = 56

# v324 text: field name and position on the line.
V324_FIELDS = [
    ("week", 0), ("towe", 1), ("cons", 3), ("svid", 4), ("elev", 5), ("azim", 6),
    ("snr1", 7), ("snr2", 8), ("cph1", 9), ("cph2", 11), ("rng1", 13), ("rng2", 15),
]

SHORT = ("leap", "cons", "sats", "svid", "elev", "snr1", "snr2", "snr3",
         "pst1", "pst2", "pst3", "rst1", "rst2", "rst3")
INT = ("week", "azim", "lck1", "lck2")
DOUBLE = ("towe", "cph1", "cph2", "cph3", "rng1", "rng2", "rng3")
FLOAT = ("lon", "lat", "hei")

RECORD_COLUMNS = ["week", "towe", "leap", "cons", "sats", "svid", "elev", "azim",
                  "snr1", "snr2", "snr3", "pst1", "pst2", "pst3", "rst1", "rst2", "rst3",
                  "cph1", "cph2", "cph3", "rng1", "rng2", "rng3", "lon", "lat", "hei", "lck1", "lck2"]


def _type(name: str) -> T.DataType:
    if name in SHORT:
        return T.ShortType()
    if name in INT:
        return T.IntegerType()
    if name in FLOAT:
        return T.FloatType()
    return T.DoubleType()


RECORD_SCHEMA = T.StructType(
    [T.StructField("recording", T.StringType()), T.StructField("seq", T.LongType()),
     T.StructField("version", T.IntegerType())]
    + [T.StructField(c, _type(c)) for c in RECORD_COLUMNS])


_VERSION = re.compile(r"_v(\d+)")


# ---------------------------------------------------------------- path columns


def kind_of(path: Column) -> Column:
    return (F.when(path.endswith(".bin.zip"), F.lit("binzip"))
            .when(path.endswith(".bin"), F.lit("bin"))
            .otherwise(F.lit("other")))


def version_of(path: Column) -> Column:
    """Digits of the last ``_v<digits>`` in the file name, null if none."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    digits = F.regexp_extract(name, r".*_v(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def local_form(uri: str) -> str:
    """``file:/x``, ``file:///x`` and ``/x`` name the same local file; use ``/x``."""
    return re.sub(r"^file:/+", "/", uri)


def recording_of(path: Column, root: str = ARCHIVE_PREFIX) -> Column:
    """Path below the archive root without ``.bin`` / ``.bin.zip``."""
    base = local_form(root)
    p = F.regexp_replace(path, r"^file:/+", "/")
    rel = F.when(p.startswith(base), F.substring(p, len(base) + 1, 1 << 20)).otherwise(path)
    return F.regexp_replace(rel, r"\.bin(\.zip)?$", "")


# ---------------------------------------------------------------- per-file decoding


def _version(path: str) -> int | None:
    name = path.rsplit("/", 1)[-1]
    found = _VERSION.findall(name)
    return int(found[-1]) if found else None


#: What a damaged, encrypted or unknown archive raises when it is read.
BROKEN_ZIP = (zipfile.BadZipFile, KeyError, OSError, EOFError, zipfile.LargeZipFile, ValueError, zlib.error,
              RuntimeError, NotImplementedError)


def open_file(path: str, content: bytes | None = None) -> BinaryIO:
    """The file's bytes as a stream that can jump, from its content or from where it lies."""
    if content is not None:
        return io.BytesIO(content)
    from pyarrow import fs

    if ":" not in path.split("/", 1)[0] or path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file(local_form(path))
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)


@contextmanager
def open_log(path: str, content: bytes | None = None) -> Iterator[tuple[BinaryIO, int]]:
    """The log in a file, unzipped while it is read, and its length in bytes."""
    with open_file(path, content) as file:
        if not path.endswith(".bin.zip"):
            size = file.seek(0, io.SEEK_END)
            file.seek(0)
            yield file, size
            return
        with zipfile.ZipFile(file) as archive:
            member = archive.getinfo(path.rsplit("/", 1)[-1][: -len(".zip")])  # named as the archive
            with archive.open(member) as log:
                yield log, member.file_size


def _structured(layout, size):
    return np.dtype({"names": [f for f, _, _ in layout], "formats": [t for _, t, _ in layout],
                     "offsets": [o for _, _, o in layout], "itemsize": size})


V325_DTYPE = _structured(V325_LAYOUT, V325_SIZE)
V326_DTYPE = _structured(V326_LAYOUT, V326_SIZE)


#: Header length and record length of the binary formats.
LAYOUT_SIZES = {325: (0, V325_SIZE), 326: (V326_HEADER, V326_SIZE)}


def whole_records(version: int, size: int) -> int | None:
    """Number of records in a binary log of ``size`` bytes, or None if the last one is cut off."""
    header, record = LAYOUT_SIZES[version]
    body = size - header
    return body // record if body >= 0 and body % record == 0 else None


def text_parts(log: BinaryIO) -> Iterator[list[str]]:
    """The non-blank lines of a text log, some at a time."""
    rest = b""
    while data := log.read(PART_BYTES):
        data = rest + data
        end = data.rfind(b"\n") + 1
        rest = data[end:]
        yield [line for line in data[:end].decode("utf-8").splitlines() if line.strip()]
    yield [line for line in rest.decode("utf-8").splitlines() if line.strip()]


def count_records(path: str, length: int | None, content: bytes | None = None) -> int | None:
    """Number of records of a log, or None if it is damaged, cut off or of an unknown version.

    An unzipped binary log is judged by its length; others are read once, in parts.
    """
    version = _version(path)
    if version not in KNOWN_VERSIONS:
        return None
    if version != 324 and not path.endswith(".zip"):
        return whole_records(version, len(content) if content is not None else length or 0)
    try:
        with open_log(path, content) as (log, size):
            if version == 324:
                return sum(map(len, text_parts(log)))
            count = whole_records(version, size)
            while count is not None and log.read(PART_BYTES):  # reading to the end checks the archive's checksum
                pass
            return count
    except BROKEN_ZIP:
        return None


def cut_log(path: str, length: int | None, content: bytes | None = None, checked: bool = False) -> Iterator[dict]:
    """Parts of a sound log: the first record's position, the GPS week of the header, and the bytes.

    Parts of an unzipped binary log outside the listing carry their number of
    records instead of bytes. A log that is not sound has no parts; ``checked``
    ones are known to be.
    """
    version = _version(path)
    if not checked and not count_records(path, length, content):
        return
    with open_log(path, content) as (log, size):
        if version == 324:
            first = 0
            for lines in text_parts(log):
                if lines:
                    yield {"first": first, "body": "\n".join(lines).encode()}
                first += len(lines)
            return
        header, record = LAYOUT_SIZES[version]
        head = log.read(header)
        week = int(np.frombuffer(head, "<i4", 1, V326_WEEK_OFFSET)[0]) if header else None
        n, step = whole_records(version, size), max(1, PART_BYTES // record)
        for first in range(0, n, step):
            part = {"first": first, "week": week, "n": min(step, n - first)}
            if content is not None or path.endswith(".zip"):
                part["body"] = log.read(part["n"] * record)
            yield part


def _decode_binary(version: int, data: bytes, week: int | None) -> dict[str, np.ndarray]:
    layout, kind = (V325_LAYOUT, V325_DTYPE) if version == 325 else (V326_LAYOUT, V326_DTYPE)
    rec = np.frombuffer(data, dtype=kind)
    out = {f: rec[f] for f, _, _ in layout}
    if version == 326:
        out["week"] = np.full(len(rec), week, dtype=np.int32)
    return out


def _decode_text(data: bytes) -> dict[str, np.ndarray]:
    fields = pd.Series(data.decode("utf-8").splitlines(), dtype=object).str.split()
    return {name: pd.to_numeric(fields.str[pos], errors="coerce").to_numpy(dtype=float) for name, pos in V324_FIELDS}


def decode_part(recording: str, version: int, first: int, data: bytes, week: int | None = None) -> pd.DataFrame:
    """The records of one part of a log."""
    cols = _decode_text(data) if version == 324 else _decode_binary(version, data, week)
    n = len(cols["towe"])
    frame = {"recording": np.full(n, recording, dtype=object), "seq": np.arange(first, first + n, dtype=np.int64),
             "version": np.full(n, version, dtype=np.int32)}
    for c in RECORD_COLUMNS:
        frame[c] = _as_column(c, cols[c]) if c in cols else pd.array([None] * n, dtype=_pandas_dtype(c))
    return pd.DataFrame(frame)


def _pandas_dtype(c: str) -> str:
    if c in SHORT:
        return "Int16"
    if c in INT:
        return "Int32"
    if c in FLOAT:
        return "Float32"
    return "Float64"


def _as_column(c: str, values: np.ndarray):
    if c in SHORT or c in INT:
        if values.dtype.kind == "f":
            return _float_to_int(values, c)
        return values.astype(np.int16 if c in SHORT else np.int32)
    if c in FLOAT:
        return values.astype(np.float32)
    return values.astype(np.float64)


def _float_to_int(values: np.ndarray, c: str):
    s = pd.Series(values, dtype="Float64")
    limits = np.iinfo(np.int16 if c in SHORT else np.int32)
    whole = s.notna() & (s == s.round()) & s.between(limits.min, limits.max)  # a value that doesn't fit is null
    return s.where(whole).astype(_pandas_dtype(c))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int | None, bytes | None]]:
    """Path, length and content of each file; a listed file without content is empty."""
    for batch in batches:
        held = "content" in batch.schema.names
        for i in range(len(batch)):
            content = (batch["content"][i].as_py() or b"") if held else None
            yield batch["path"][i].as_py(), None if held else batch["length"][i].as_py(), content


def _cutter(checked: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, length, content in _listed(batches):
            for part in cut_log(path, length, content, checked):
                yield pa.RecordBatch.from_pylist([{"path": path} | part], PART_SCHEMA)
    return run


def _inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, length, content in _listed(batches):
        n = count_records(path, length, content) if path.endswith((".bin", ".bin.zip")) else None
        yield pa.RecordBatch.from_pydict({"path": [path], "decodable": [n is not None], "n_records": [n or 0]})


def _decode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in parts:
        for path, recording, first, week, n, body in frame.itertuples(index=False):
            version = _version(path)
            if body is None:
                header, record = LAYOUT_SIZES[version]
                with open_file(path) as file:
                    file.seek(header + first * record)
                    body = file.read(int(n) * record)
            yield decode_part(recording, version, first, body, week)


PART_SCHEMA = pa.schema([("path", pa.string()), ("first", pa.int64()), ("week", pa.int32()), ("n", pa.int64()),
                         ("body", pa.binary())])


# ---------------------------------------------------------------- DataFrame API


def _source(listing: DataFrame) -> DataFrame:
    return listing.select("path", "content" if "content" in listing.columns else "length")


def read_raw(listing: DataFrame, root: str = ARCHIVE_PREFIX, checked: bool = False) -> DataFrame:
    """All records of every decodable log of a listing, keyed by (recording, seq).

    ``recording`` is the path below ``root`` without ``.bin`` / ``.bin.zip``.
    Damaged logs give no records. Set ``checked`` if ``inspect_files`` has found
    all of them sound, so that archives are unzipped only once more.
    """
    files = _source(listing).filter(F.col("path").endswith(".bin") | F.col("path").endswith(".bin.zip"))
    if "content" not in listing.columns:
        files = files.repartition("path")  # a listing is short, its files are not
    parts = files.mapInArrow(_cutter(checked), "path string, first long, week int, n long, body binary").repartition("path", "first")
    return parts.select("path", recording_of(F.col("path"), root).alias("recording"), "first", "week", "n",
                        "body").mapInPandas(_decode, RECORD_SCHEMA)


def inspect_files(files: DataFrame) -> DataFrame:
    """Per path: whether the log decodes, and its record count, without decoding a record."""
    source = _source(files)
    if "content" not in files.columns:
        source = source.repartition("path")
    return source.mapInArrow(_inspect, "path string, decodable boolean, n_records long")


def scan_archive(spark, root: str, glob: str = "*.bin*") -> DataFrame:
    """Paths and lengths of the files below an archive folder; their contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(root).select("path", "length"))
