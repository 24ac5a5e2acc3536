"""A log of numbered commits, each a small JSON file, that any number of writers can add to.

A commit is written aside and then renamed to its number, which fails where that number is taken.  So
of two writers one comes first, and a reader sees a commit whole or not at all.
"""

from __future__ import annotations

import json
import uuid
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_rename = Lock()  # a local file system checks and renames in two steps


def read_commits(spark: SparkSession, folder: str) -> list[dict]:
    """All commits in order; none where the folder doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    names = sorted(n for n in (s.getPath().getName() for s in files.listStatus(path))
                   if n.endswith(".json") and not n.startswith("."))
    found = []
    for name in names:
        stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(path, name))
        try:
            found.append(json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()
    return found


def commit(spark: SparkSession, folder: str, number: int, content: dict) -> bool:
    """Add commit ``number`` (from 1); False if another writer has added it before."""
    fs = spark._jvm.org.apache.hadoop.fs
    path, conf = fs.Path(folder), spark._jsc.hadoopConfiguration()
    files, draft = path.getFileSystem(conf), fs.Path(path, f".draft-{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(json.dumps(content).encode())
    stream.close()
    place = fs.Path(path, f"{number:012d}.json")
    keep = spark.sparkContext._gateway.new_array(fs.Options.Rename, 0)
    try:
        with _rename:
            fs.FileContext.getFileContext(files.getUri(), conf).rename(
                files.makeQualified(draft), files.makeQualified(place), keep)
        return True
    except Py4JJavaError as e:
        files.delete(draft, False)
        if e.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
