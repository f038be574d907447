"""Reading stored product levels.

Levels written by this library are Parquet datasets partitioned by recording
(``read_level``). Per-file level tables written by other tools may use codecs
or nanosecond timestamps that Spark's Parquet reader rejects; ``read_foreign_levels``
reads such files as a binary-file listing and decodes each file with PyArrow
inside the tasks (``mapInArrow``), casting timestamps to microseconds.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEVEL_SUFFIX = re.compile(r"(_lvl[0-3])?\.(pq|parquet)$")


def read_level(spark: SparkSession, path: str) -> DataFrame:
    """A level table written by ``products.write_level`` or the level 0 ingest."""
    return spark.read.parquet(path)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    simple = {
        T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
        T.ShortType: pa.int16(), T.ByteType: pa.int8(), T.DoubleType: pa.float64(),
        T.FloatType: pa.float32(), T.BooleanType: pa.bool_(), T.TimestampType: pa.timestamp("us", tz="UTC"),
        T.TimestampNTZType: pa.timestamp("us"), T.DateType: pa.date32(), T.BinaryType: pa.binary(),
    }
    for k, v in simple.items():
        if isinstance(dt, k):
            return v
    raise TypeError(f"unsupported column type {dt}")


def _decoder(schema: T.StructType, root: str):
    target = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                table = pq.read_table(io.BytesIO(content))
                rel = path[len(root):] if path.startswith(root) else path.rsplit("/", 1)[-1]
                recording = LEVEL_SUFFIX.sub("", rel.lstrip("/"))
                cols = []
                for f in target:
                    if f.name == "recording" and "recording" not in table.column_names:
                        cols.append(pa.array([recording] * table.num_rows, type=pa.string()))
                    elif f.name in table.column_names:
                        col = table.column(f.name)
                        if pa.types.is_timestamp(col.type) and pa.types.is_timestamp(f.type):
                            col = col.cast(pa.timestamp("us", tz=col.type.tz), safe=False)
                        cols.append(col.cast(f.type, safe=False))
                    else:
                        cols.append(pa.nulls(table.num_rows, type=f.type))
                out = pa.Table.from_arrays(cols, names=names)
                yield from out.to_batches(max_chunksize=100_000)

    return run


def read_foreign_levels(spark: SparkSession, root: str, schema: T.StructType, glob: str = "*.pq") -> DataFrame:
    """Per-file level tables below ``root`` as one DataFrame with the given ``schema``.

    A ``recording`` column in the schema that the files lack is filled with the
    file's path below ``root`` without its level suffix; other missing columns
    are null; nanosecond timestamps are truncated to microseconds.
    """
    root_uri = root if "://" in root else "file:" + root
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", glob).load(root).select("path", "content"))
    return listing.mapInArrow(_decoder(schema, root_uri.rstrip("/") + "/"), schema)
