"""Spool a Python task's entire input to disk before it produces output."""

import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa

_SLICE_BYTES = 1 << 20


def spool_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consume all of ``batches``, then yield their rows in order, in slices of about 1 MB.

    Intended for ``mapInArrow`` functions whose output is as large as their input. Spark keeps
    sending to a worker that is blocked on a write, which can deadlock once both socket buffers
    fill. Buffering the rows in a compressed temporary file keeps data flowing one way at a time.
    """
    slices = _slice_batches(batches)
    first = next(slices, None)
    if first is None:
        return
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with tempfile.TemporaryFile() as file:
        with pa.ipc.new_stream(file, first.schema, options=options) as writer:
            for batch in chain([first], slices):
                writer.write_batch(batch)
        file.seek(0)
        yield from pa.ipc.open_stream(
            file, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_rows = max(len(batch) // (batch.nbytes // _SLICE_BYTES + 1), 1)
        for start in range(0, len(batch), n_rows):
            yield batch.slice(start, n_rows)
