"""External sort for stateful operators, where a key's rows arrive unordered and may not fit in memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.stateful_processor import MapState

# Pages per spilled run. The merge holds about one run in memory, plus one page from each other run.
PAGES_PER_RUN = 64


def external_sort(
    chunks: Iterable[pd.DataFrame],
    sort_cols: Sequence[str],
    rows_per_run: int,
    spill_state: MapState,
) -> Iterator[pd.DataFrame]:
    """Yield all rows as consecutive DataFrames in ascending order of ``sort_cols``.

    Inputs with fewer than ``rows_per_run`` rows are sorted in memory. Larger inputs spill sorted runs to
    ``spill_state``, a map from page ID to bytes in the on-disk state store, which is cleared at the end. Pages are read
    back in order of their first sort key, so all rows that sort before the next unread page can be emitted.
    """
    sort_cols = list(sort_cols)
    sorted_runs = (run.sort_values(sort_cols) for run in _runs(chunks, rows_per_run))
    first_run = next(sorted_runs)
    if len(first_run) < rows_per_run:
        yield first_run
        return

    page_index = []
    rows_per_page = -(-rows_per_run // PAGES_PER_RUN)
    for run in chain([first_run], sorted_runs):
        for page in iter_chunks(run, rows_per_page):
            spill_state.updateValue((len(page_index),), (packed(page),))
            page_index.append(
                (tuple(page[name].iloc[0] for name in sort_cols), len(page_index))
            )
    page_index.sort()

    merge_buffer = first_run[:0]
    for start in range(0, len(page_index), PAGES_PER_RUN):
        stop = start + PAGES_PER_RUN
        loaded_pages = (
            deserialise_frame(spill_state.getValue((page_id,))[0])
            for _, page_id in page_index[start:stop]
        )
        merge_buffer = pd.concat([merge_buffer, *loaded_pages]).sort_values(sort_cols)
        next_page_key = page_index[stop][0] if stop < len(page_index) else None
        _, n_ready = pd.MultiIndex.from_frame(merge_buffer[sort_cols]).slice_locs(
            end=next_page_key
        )
        yield merge_buffer[:n_ready]
        merge_buffer = merge_buffer[n_ready:]
    spill_state.clear()


def iter_chunks(pdf: pd.DataFrame, chunk_size: int) -> Iterator[pd.DataFrame]:
    """Iterate over a DataFrame in chunks of at most ``chunk_size`` rows."""
    return (pdf[start : start + chunk_size] for start in range(0, len(pdf), chunk_size))


def packed(pdf: pd.DataFrame) -> bytes:
    """Serialise a DataFrame to a state value in Arrow IPC stream format, which stays readable after library upgrades."""
    table = pa.Table.from_pandas(
        pdf, preserve_index=False, nthreads=1
    ).replace_schema_metadata()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialise_frame(payload: bytes) -> pd.DataFrame:
    """Deserialise a DataFrame written by :func:`packed`."""
    return pa.ipc.open_stream(pa.py_buffer(payload)).read_pandas(use_threads=False)


def _runs(chunks: Iterable[pd.DataFrame], rows_per_run: int) -> Iterator[pd.DataFrame]:
    buffer = []
    for chunk in chain.from_iterable(
        iter_chunks(chunk, rows_per_run) for chunk in chunks
    ):
        buffer.append(chunk)
        if sum(map(len, buffer)) >= rows_per_run:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)
