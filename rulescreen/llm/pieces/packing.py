"""Compact binary serialization for arrays. One Spark row per word would be several times the size of the word."""

import numpy as np
import pyarrow as pa

from rulescreen.llm.arrays import lengths_to_offsets
from rulescreen.llm.texts import binary_array, flatten_to_bytes, list_array

_CODEC = "zstd"
_INT_DTYPE = np.dtype("<i4")
_LENGTH_PREFIX_BYTES = 8


def pack_integers(values: np.ndarray) -> bytes:
    """Serialize integers below 2^31 as byte planes, least significant first, so small values compress well."""
    return _compress(
        np.ascontiguousarray(values, _INT_DTYPE)
        .view(np.uint8)
        .reshape(-1, _INT_DTYPE.itemsize)
        .T.tobytes()
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    """Deserialize the output of ``pack_integers``."""
    planes = np.frombuffer(_decompress(packed), np.uint8).reshape(
        _INT_DTYPE.itemsize, -1
    )
    return np.column_stack(list(planes)).view(_INT_DTYPE).ravel()


def pack_texts(texts: pa.Array) -> list[bytes]:
    """Serialize binary strings as their lengths and concatenated bytes."""
    data, offsets = flatten_to_bytes(texts)
    return [pack_integers(np.diff(offsets)), _compress(data)]


def unpack_texts(lengths: bytes, data: bytes) -> pa.Array:
    """Deserialize the output of ``pack_texts``."""
    return binary_array(_decompress(data), lengths_to_offsets(unpack_integers(lengths)))


def pack_lists(lists: pa.Array) -> list[bytes]:
    """Serialize integer lists as their lengths and flattened values."""
    return [
        pack_integers(lists.value_lengths().to_numpy()),
        pack_integers(lists.flatten().to_numpy()),
    ]


def unpack_lists(lengths: bytes, values: bytes) -> pa.Array:
    """Deserialize the output of ``pack_lists``."""
    return list_array(
        unpack_integers(values), lengths_to_offsets(unpack_integers(lengths))
    )


def pack_table(table: pa.Table) -> bytes:
    """Serialize a table with any schema as a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=_CODEC, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack_table(packed: bytes) -> pa.Table:
    """Deserialize the output of ``pack_table``."""
    return pa.ipc.open_stream(packed).read_all()


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(_LENGTH_PREFIX_BYTES) + pa.compress(
        data, _CODEC, asbytes=True
    )


def _decompress(packed: bytes) -> bytes:
    return pa.decompress(
        packed[_LENGTH_PREFIX_BYTES:],
        int.from_bytes(packed[:_LENGTH_PREFIX_BYTES]),
        _CODEC,
        asbytes=True,
    )
