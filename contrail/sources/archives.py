"""Zipped CSV archives read on the executors.

Each archive is one row of a ``binaryFile`` scan, so archives are read in
parallel, one task per file (a zip cannot be split, and one archive must fit
in a task's memory). The matching members are decompressed inside the task and
emitted as (archive, line_no, line) rows -- the line table that
``contrail.sources.ontime_lines`` parses. Unreadable archives produce one
report row each instead of failing the job.
"""

from __future__ import annotations

import io
import itertools
import os
import re
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

LINES_PER_BATCH = 20_000
LINE_SCHEMA = "archive string, line_no bigint, line string, error string"


def read_zipped_lines(spark: SparkSession, path: str, member: str = r".*\.csv$",
                      encoding: str = "latin-1") -> DataFrame:
    """Lines of all members matching ``member`` (a regular expression) in every zip under ``path``.

    Rows: archive (file name), line_no (0 = first line, usually the header),
    line, and error (null for lines; the reason for an unreadable archive or
    member, whose row has null line_no and line). Lines end at newlines only and
    are numbered through all members in the archive's order.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    pattern = re.compile(member)

    def unzip(batches):
        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                name, count = os.path.basename(p), 0
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as z:
                        names = [n for n in z.namelist() if pattern.search(n)]
                        if not names:
                            raise ValueError("no matching member")
                        for member_name in names:
                            with z.open(member_name) as raw:
                                while found := list(itertools.islice(raw, LINES_PER_BATCH)):
                                    yield pd.DataFrame({
                                        "archive": name, "line_no": range(count, count + len(found)),
                                        "line": [x.decode(encoding).rstrip("\r\n") for x in found], "error": None})
                                    count += len(found)
                except (zipfile.BadZipFile, ValueError, OSError, EOFError, RuntimeError, zlib.error) as e:
                    # RuntimeError: an encrypted member, or one packed in an unknown way
                    yield pd.DataFrame([(name, None, None, f"{type(e).__name__}: {e}")],
                                       columns=["archive", "line_no", "line", "error"])

    return files.select("path", "content").mapInPandas(unzip, LINE_SCHEMA)
