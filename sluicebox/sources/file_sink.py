"""A sink that writes each row to its own named file, which Spark's writers do not support."""

from __future__ import annotations

import os
import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.sources.filesystem import FileSystem


def write_files(files_df: DataFrame, root: str) -> int:
    """Write each row's `file_content` to its `file_path` under `root`; return the number written.

    Writes run on executors and are atomic. Existing files are skipped, so task retries and reruns
    are idempotent. An optional `modified_at` column sets the modification time on mounted file
    systems; object stores keep the upload time.
    """
    hadoop_fs = FileSystem(files_df.sparkSession, root)
    hadoop_fs.make_folder(hadoop_fs.root)
    arrow_root = re.sub(r"\As3a:", "s3:", hadoop_fs.root.removeprefix("file:"))
    is_local = arrow_root.startswith("/")

    # Nested functions are pickled by value, so executors do not need this package installed.
    def write_batches(batches):
        arrow_fs, base_path = (
            (fs.LocalFileSystem(), arrow_root)
            if is_local
            else fs.FileSystem.from_uri(arrow_root)
        )
        for batch in batches:
            written_count = 0
            for path, content, mtime_micros in zip(*batch.to_pydict().values()):
                if ".." in path.split("/"):
                    raise ValueError(f"{path!r} leads out of the root folder")
                target_path = f"{base_path}/{path}"
                if arrow_fs.get_file_info(target_path).is_file:
                    continue
                parent_dir = target_path.rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                arrow_fs.create_dir(parent_dir)
                with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content)
                if is_local and mtime_micros is not None:
                    os.utime(temp_path, ns=(mtime_micros * 1000, mtime_micros * 1000))
                arrow_fs.move(temp_path, target_path)
                written_count += 1
            yield pa.record_batch({"written": [written_count]})

    mtime_expr = (
        "unix_micros(modified_at)"
        if "modified_at" in files_df.columns
        else "bigint(NULL)"
    )
    payload_df = files_df.selectExpr(
        "file_path", "binary(file_content) AS content", f"{mtime_expr} AS micros"
    )
    return (
        payload_df.mapInArrow(write_batches, "written bigint")
        .agg(F.sum("written"))
        .first()[0]
        or 0
    )
