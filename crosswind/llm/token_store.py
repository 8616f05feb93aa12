"""A tokenized corpus stored as raw binary files, with constant-time document lookup by key.

A store is a directory with this layout:

- ``payload/N.bin``: raw little-endian token ids. In filename order, the shards hold all documents sorted by ``doc_id``.
- ``index/N.mph``: one index bucket, a minimal perfect hash function followed by one record per slot. A record holds
  the key's fingerprint and the document's location. The index does not store the keys themselves.
- ``keys/``: the keys as a Parquet table, for listing the documents.
- ``store.json``: the format metadata. It is written last, so its presence marks the store as complete.

Tasks read and write the files directly, on any file system that PyArrow supports. Each file is written to a unique
temporary path and then renamed, and every attempt produces the same content, so failed and retried tasks are safe.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import chain
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    expr,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from crosswind.errors import InputError
from crosswind.llm.perfect_hash import NOT_FOUND, PerfectHash
from crosswind.llm.ragged import RaggedArray
from crosswind.llm.tasks import (
    Columns,
    iter_chunks,
    map_batches,
    map_groups,
    share,
    valid_utf8_column,
)
from crosswind.llm.token_ids import TokenEncoder
from crosswind.operators.ranking import with_cumulative_weight
from crosswind.sources.files import create_text_atomic, exists, resolve_path
from crosswind.sources.workspace import materialize_lookup, materialize_with_metrics

# ``offset`` is a document's token offset within its shard, and ``start`` is its token offset within the whole store.
_INDEX_RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
        ("offset", "<u8"),
        ("start", "<u8"),
    ]
)
_LOCATION_FIELDS = _INDEX_RECORD_DTYPE.names[1:]
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A handle to an existing store. Keys are ``(doc_id, copy)``, where ``copy`` is 0 unless the id is duplicated."""

    uri: str
    id_type: str
    end_id: int
    buckets: int
    documents: int
    tokens: int

    @classmethod
    def open(cls, uri: str) -> TokenStore:
        """Open a store by its URI or absolute path. Does not require a Spark session."""
        file_system, root = FileSystem.from_uri(uri)
        with file_system.open_input_stream(f"{root}/store.json") as stream:
            return cls(**{**json.loads(stream.read()), "uri": uri})

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.parquet(f"{unquote(self.uri)}/keys")

    def read(self, keys_df: DataFrame, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``copy``, ``start``, ``n_tokens`` and ``ids`` for each ``keys_df`` row found in the store.

        ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed`` is set. ``copy`` defaults
        to 0 if the column is missing. Only keys and locations are shuffled: first by index bucket, then by token range.
        """
        copy = (col("copy") if "copy" in keys_df.columns else lit(0)).cast("bigint")
        keys_df = keys_df.select("doc_id", copy.alias("copy"))
        key_schema = keys_df.schema.toNullable().toDDL()

        def look_up_locations(batch: pa.RecordBatch) -> Iterator[Columns]:
            for bucket, rows in _split_sorted_batch(batch, batch["bucket"].to_numpy()):
                is_present, records = _IndexBucket(self, bucket).find(
                    _digests_to_uint64(rows["digest"])
                )
                rows = rows.filter(is_present)
                yield {
                    "doc_id": rows["doc_id"],
                    "copy": rows["copy"],
                    **{n: records[n].astype("i8") for n in _LOCATION_FIELDS},
                }

        def fetch_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
            for shard, shard_rows in _split_sorted_batch(
                batch, batch["shard"].to_numpy()
            ):
                with self._open(_payload_path(shard)) as payload:
                    for _, rows in _split_sorted_batch(
                        shard_rows, np.cumsum(shard_rows["n_tokens"]) // _IDS_PER_BATCH
                    ):
                        spans = list(
                            zip(
                                rows["offset"].to_pylist(), rows["n_tokens"].to_pylist()
                            )
                        )
                        ids = np.concatenate(
                            [self._ids(payload, *span) for span in spans]
                        ).astype("<i4")
                        ids = RaggedArray.of_sizes(ids, rows["n_tokens"].to_numpy())
                        passthrough_cols = {
                            name: rows[name]
                            for name in ("doc_id", "copy", "start", "n_tokens")
                        }
                        yield {
                            **passthrough_cols,
                            "ids": ids.as_binary() if packed else ids.as_lists(),
                        }

        bucketed_df = (
            _with_bucket(keys_df, self.buckets)
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
        )
        locations_df = map_batches(
            bucketed_df,
            ", ".join([key_schema, *(f"{name} bigint" for name in _LOCATION_FIELDS)]),
            look_up_locations,
        )
        n_partitions = max(
            keys_df.sparkSession.sparkContext.defaultParallelism,
            self.tokens // (256 * _IDS_PER_BATCH),
        )
        locations_df = locations_df.repartition(
            n_partitions, expr(f"start div {_IDS_PER_BATCH}")
        ).sortWithinPartitions("start")
        ids_type = "binary" if packed else "array<int>"
        return map_batches(
            locations_df,
            f"{key_schema}, start bigint, n_tokens bigint, ids {ids_type}",
            fetch_tokens,
        )

    def _ids(self, payload: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        item_size = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            payload.read_at(count * item_size, offset * item_size), self.id_type, count
        )

    def _open(self, name: str) -> pa.NativeFile:
        file_system, root = FileSystem.from_uri(self.uri)
        return file_system.open_input_file(f"{root}/{name}")


class TokenReader:
    """Reads individual documents without Spark, e.g. in a training loop. Index buckets are kept in an LRU cache."""

    def __init__(self, store: TokenStore, cached_buckets: int = 64):
        self._store = store
        self._bucket = lru_cache(cached_buckets)(
            lambda bucket_id: _IndexBucket(store, bucket_id)
        )

    def get(self, doc_id: int | str | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store."""
        digest = hashlib.sha256(
            (f"{copy}" if doc_id is None else f"{copy}:{doc_id}").encode()
        ).digest()
        bucket = self._bucket(int.from_bytes(digest[-4:], "big") % self._store.buckets)
        for record in bucket.find(np.frombuffer(digest, "<u8")[None])[1]:
            with self._store._open(_payload_path(record["shard"])) as payload:
                return self._store._ids(
                    payload, int(record["offset"]), int(record["n_tokens"])
                )
        return None


def write_token_store(
    docs_df: DataFrame,
    path: str,
    encoder: TokenEncoder,
    shard_bytes: int = 64 << 20,
    bucket_keys: int = 1 << 16,
) -> TokenStore:
    """Tokenize each ``text`` in full and write the ids to a new directory, sorted by ``doc_id`` (integer or string).

    Each shard covers at most about ``shard_bytes`` of text, and each index bucket holds about ``bucket_keys`` keys.
    A null or empty text is stored as the end id alone. Null ids sort first. Rows with duplicate ids are all stored,
    with ``copy`` numbered from 0. An empty DataFrame produces an empty store.
    """
    spark = docs_df.sparkSession
    if exists(spark, path):
        raise InputError(f"{path} exists already; a store is written to a new folder")
    file_system, location = resolve_path(spark, path)
    uri = file_system.makeQualified(location).toUri().toASCIIString()
    id_type = "<u2" if encoder.highest_id < 1 << 16 else "<u4"

    locations_df = _write_payload(
        docs_df.select("doc_id", "text"), uri, encoder, id_type, shard_bytes
    )
    locations_df, totals = materialize_with_metrics(
        locations_df, documents=F.count("*"), tokens=coalesce(F.sum("n_tokens"), lit(0))
    )
    store = TokenStore(
        uri,
        id_type,
        encoder.end_id,
        max(math.ceil(totals["documents"] / bucket_keys), 1),
        **totals,
    )
    _write_index(_with_start_and_copy(locations_df), store).write.parquet(
        f"{path}/keys"
    )
    create_text_atomic(spark, f"{path}/store.json", json.dumps(asdict(store), indent=2))
    return store


def _write_payload(
    docs_df: DataFrame, uri: str, encoder: TokenEncoder, id_type: str, shard_bytes: int
) -> DataFrame:
    """Range-partition by ``doc_id``, write one shard per partition, and return each document's location."""
    spark = docs_df.sparkSession
    broadcast_encoder = share(spark, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        if (first_batch := next(batches, None)) is None:
            return
        with _open_atomic_output(uri, _payload_path(shard)) as stream:
            for rows in (
                batch[chunk]
                for batch in chain([first_batch], batches)
                for chunk in iter_chunks(batch["text"], 4 << 20)
            ):
                ids = broadcast_encoder.value(rows["text"])
                stream.write(ids.values.astype(id_type).tobytes())
                columns = [
                    rows["doc_id"],
                    np.full(len(rows), shard),
                    tokens_written + ids.offsets[:-1],
                    ids.sizes,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "offset", "n_tokens"]
                )
                tokens_written += len(ids.values)

    text_bytes = docs_df.select(F.sum(octet_length("text"))).collect()[0][0] or 0
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(text_bytes / shard_bytes)
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        docs_df.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", valid_utf8_column())
    )
    return sorted_df.mapInArrow(
        write_shard,
        f"doc_id {dict(docs_df.dtypes)['doc_id']}, shard bigint, offset bigint, n_tokens bigint",
    )


def _with_start_and_copy(locations_df: DataFrame) -> DataFrame:
    shard_sizes_df = locations_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("tokens")
    )
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    offsets_df = locations_df.join(
        materialize_lookup(shard_sizes_df.select("shard", shard_start.alias("before"))),
        "shard",
    )
    offsets_df = offsets_df.withColumns(
        {"start": col("before") + col("offset"), "one": lit(1)}
    )
    ranked_df = with_cumulative_weight(
        offsets_df, ["doc_id"], "start", "one", band=col("shard")
    )
    return ranked_df.select("doc_id", col("below").alias("copy"), *_LOCATION_FIELDS)


def _write_index(places: DataFrame, store: TokenStore) -> DataFrame:
    """Write one index file per bucket from the document locations in ``places``, and return the keys."""

    def write_buckets(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        for start, end in zip(offsets, offsets[1:]):
            rows = batch[start:end].filter(batch["digest"][start:end].is_valid())
            digests = _digests_to_uint64(rows["digest"])
            perfect_hash = PerfectHash.build(digests[:, :2])
            records = np.zeros(len(rows), _INDEX_RECORD_DTYPE)
            slots = perfect_hash.slots(digests[:, :2])
            for name, values in {
                "fingerprint": digests[:, 2],
                **{name: rows[name] for name in _LOCATION_FIELDS},
            }.items():
                records[name][slots] = values
            with _open_atomic_output(
                store.uri, _index_path(batch["bucket"][start].as_py())
            ) as stream:
                stream.write(perfect_hash.to_bytes() + records.tobytes())
            yield {"doc_id": rows["doc_id"], "copy": rows["copy"]}

    # Write a file for empty buckets too, so that a missing file is always an error.
    all_buckets_df = places.sparkSession.range(store.buckets).toDF("bucket")
    bucketed_df = _with_bucket(places, store.buckets).unionByName(
        all_buckets_df, allowMissingColumns=True
    )
    return map_groups(
        bucketed_df,
        "bucket",
        bucketed_df.select("doc_id", "copy").schema.toDDL(),
        write_buckets,
    )


class _IndexBucket:
    def __init__(self, store: TokenStore, bucket_id: int):
        with store._open(_index_path(bucket_id)) as stream:
            content = stream.read()
        self._function, records_offset = PerfectHash.read(content)
        self._records = np.frombuffer(
            content, _INDEX_RECORD_DTYPE, offset=records_offset
        )

    def find(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that are present, based on their fingerprints, and the matching records."""
        slots = self._function.slots(digests[:, :2])
        is_present = slots != NOT_FOUND
        is_present[is_present] = (
            self._records["fingerprint"][slots[is_present]] == digests[is_present, 2]
        )
        return is_present, self._records[slots[is_present]]


def _with_bucket(keys_df: DataFrame, n_buckets: int) -> DataFrame:
    """Add each key's SHA-256 ``digest`` and its ``bucket``.

    The first 16 bytes of the digest determine the slot, the next 8 are the fingerprint, and the last 4 pick the bucket.
    """
    digest: Column = sha2(concat_ws(":", "copy", "doc_id"), 256)
    bucket = conv(substring(digest, -8, 8), 16, 10).cast("bigint") % n_buckets
    return keys_df.withColumns({"digest": unhex(digest), "bucket": bucket})


def _digests_to_uint64(column: pa.Array) -> np.ndarray:
    return RaggedArray.of_bytes(column).values.view("<u8").reshape(-1, 4)


def _split_sorted_batch(
    batch: pa.RecordBatch, sorted_keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    unique_keys, starts, counts = np.unique(
        sorted_keys, return_index=True, return_counts=True
    )
    return zip(unique_keys.tolist(), map(batch.slice, starts, counts))


@contextmanager
def _open_atomic_output(uri: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, root = FileSystem.from_uri(uri)
    directory = f"{root}/{name.partition('/')[0]}"
    file_system.create_dir(directory)
    temp_path = f"{directory}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, f"{root}/{name}")


def _payload_path(shard: int) -> str:
    return f"payload/{shard:08d}.bin"


def _index_path(bucket: int) -> str:
    return f"index/{bucket:08d}.mph"
