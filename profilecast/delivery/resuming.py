"""Input validation for resumed jobs.

A state folder records the inputs of its run. Otherwise, reusing the folder with different input
would report the previous result without sending any of the new data.
"""

import hashlib
import json
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from profilecast.sources.storage import Folder, escape_glob, read_bytes, write_bytes


class RunMismatchError(FileExistsError):
    """The state folder belongs to a run with different input or settings."""


def start_or_resume(folder: Folder, first_table: str, **inputs: str | int) -> bool:
    """Return whether a run has already written ``first_table``; raise if its ``inputs`` differ.

    Until that table is complete nothing depends on the recorded inputs, so they are overwritten.
    """
    inputs_path = folder.path(f"{first_table}_inputs") + "/inputs.json"
    if not folder.is_complete(first_table):
        if folder.is_complete("batches"):
            raise RunMismatchError(
                f"{folder.root} holds another kind of upload; use a new folder"
            )
        write_bytes(folder.spark, inputs_path, json.dumps(inputs).encode())
        return False
    saved_inputs = {}
    if folder.exists(f"{first_table}_inputs"):
        saved_inputs = json.loads(read_bytes(folder.spark, inputs_path))
    if changed := [
        name
        for name in saved_inputs | inputs
        if saved_inputs.get(name) != inputs.get(name)
    ]:
        raise RunMismatchError(
            f"{folder.root} holds a run with another {' and '.join(changed)}; use a new folder"
        )
    return True


def compute_digest(values: Iterable) -> str:
    return hashlib.sha256(json.dumps(sorted(values)).encode()).hexdigest()


def compute_table_digest(df: DataFrame) -> str:
    """Compute a checksum of a table's content, independent of row order."""
    hashes = xxhash64(*df.columns).cast("decimal(28, 0)")
    n_rows, hash_sum = df.agg(count("*"), F.sum(hashes)).first()
    return f"{n_rows}:{hash_sum}"


def table_digest(table: DataFrame) -> str:
    """Hash a table's file paths, sizes and modification times, or its rows if it has no files."""
    paths = [escape_glob(unquote(uri)) for uri in table.inputFiles()]
    if not paths:
        return compute_table_digest(table.select(to_json(struct("*")).alias("row")))
    files_df = table.sparkSession.read.load(
        paths, format="binaryFile", recursiveFileLookup=True
    )
    return compute_table_digest(files_df.select("path", "length", "modificationTime"))
