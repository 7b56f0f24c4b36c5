"""Read CSV files from ZIP archives, including nested ones, without extracting them to disk."""

import io
import zipfile
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.session import target_parallelism, pickle_module_by_value
from tripflow.sources import storage
from tripflow.sources.task_files import open_folder

pickle_module_by_value(__name__)

ROWS_PER_BATCH = 10_000
# An archive can contain itself, so limit recursion. Deeper archives are listed as files and skipped.
MAX_NESTING = 8
EMPTY_ARCHIVE_BYTES = 22


def is_archive(file_name: Column) -> Column:
    return F.lower(file_name).endswith(".zip")


def _walk_members(stream, name: str, size: int, route: list[int]) -> Iterator[dict]:
    """Recursively yield an archive's members, or the file itself if it can't be opened as a ZIP."""
    can_recurse = name.lower().endswith(".zip") and len(route) < MAX_NESTING
    if not (can_recurse and size >= EMPTY_ARCHIVE_BYTES and zipfile.is_zipfile(stream)):
        yield {"route": route, "file_name": name, "bytes": size}
        return
    with zipfile.ZipFile(stream) as archive:
        for index, member in enumerate(archive.infolist()):
            if not member.is_dir():
                path = f"{name}/{member.filename}"
                with archive.open(member) as member_stream:
                    yield from _walk_members(
                        member_stream, path, member.file_size, [*route, index]
                    )


def _list_archive(location: str, archive: str, size: int) -> Iterator[dict]:
    with open_folder(location).open_input_file(archive) as stream:
        yield from (
            {"archive": archive} | member
            for member in _walk_members(stream, archive, size, [])
        )


def _read_lines(
    location: str, file_name: str, archive: str, route: list[int]
) -> Iterator[dict]:
    with ExitStack() as stack:
        stream = stack.enter_context(open_folder(location).open_input_file(archive))
        for index in route:
            parent_zip = stack.enter_context(zipfile.ZipFile(stream))
            stream = stack.enter_context(parent_zip.open(parent_zip.infolist()[index]))
        for line_index, line in enumerate(
            io.TextIOWrapper(stream, "utf-8-sig", "replace", "\n")
        ):
            text = line.removesuffix("\n").removesuffix("\r")
            yield {
                "file_name": file_name,
                "line_text": text,
                "is_header": line_index == 0,
            }


def _flat_map_files(
    files_df: DataFrame, raw_dir: str, read_func, schema: str
) -> DataFrame:
    """Repartition by file name and flat-map each file with ``read_func(location, *file_args)``."""
    location = storage.qualify_path(files_df.sparkSession, raw_dir)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_args in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            for rows in batched(read_func(location, *file_args), ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    repartitioned_df = files_df.repartition(
        target_parallelism(files_df.sparkSession), "file_name"
    )
    return repartitioned_df.mapInArrow(read_files, schema)


def list_members(archives_df: DataFrame, raw_dir: str) -> DataFrame:
    """Expand archives (``file_name``, ``bytes``) in ``raw_dir`` into one such row per member file.

    A member's name is prefixed with its ``archive`` path, and ``route`` is its index at each nesting level.
    """
    schema = "archive string, route array<int>, file_name string, bytes bigint"
    return _flat_map_files(
        archives_df.select("file_name", "bytes"), raw_dir, _list_archive, schema
    )


def read_member_lines(members_df: DataFrame, raw_dir: str) -> DataFrame:
    """Return ``file_name``, ``line_text`` and ``is_header`` for each line of the archive members."""
    schema = "file_name string, line_text string, is_header boolean"
    return _flat_map_files(
        members_df.select("file_name", "archive", "route"), raw_dir, _read_lines, schema
    )
