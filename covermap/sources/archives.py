"""Zip bundles as rows: one row per member file, nested zips opened one level deep.

A bundle is one binary cell (for example from ``spark.read.format("binaryFile")``
or a table of downloads). Each bundle is expanded inside one Python task with
the standard ``zipfile`` module; scale comes from many bundles spread over
tasks, and members leave the task as soon as they are read.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("bundle_id", T.LongType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


class BundleError(ValueError):
    """Raised when a bundle is not a readable zip."""


def _members(blob: bytes) -> Iterator[tuple[str, bytes]]:
    with zipfile.ZipFile(io.BytesIO(blob)) as zf:
        for info in zf.infolist():
            if info.is_dir():
                continue
            yield info.filename, zf.read(info)


def expand_bundle(bundle_id: int, blob: bytes) -> Iterator[tuple]:
    """(bundle_id, member_path, depth, size, content) rows of one bundle, one member at a time."""
    try:
        for name, data in _members(blob):
            yield bundle_id, name, 1, len(data), data
            if name.endswith(".zip"):
                for inner, inner_data in _members(data):
                    yield bundle_id, f"{name}/{inner}", 2, len(inner_data), inner_data
    except zipfile.BadZipFile as exc:
        raise BundleError(f"bundle {bundle_id} is not a valid zip: {exc}") from exc


def bundle_members(bundles: DataFrame, id_col: str = "bundle_id", content_col: str = "content") -> DataFrame:
    """Expand every bundle and each ``.zip`` member inside it into member rows."""
    src = bundles.select(id_col, content_col)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for bid, blob in zip(pdf[id_col], pdf[content_col]):
                for row in expand_bundle(int(bid), bytes(blob)):
                    yield pd.DataFrame([row], columns=MEMBER_SCHEMA.names)

    return src.mapInPandas(expand, MEMBER_SCHEMA)
