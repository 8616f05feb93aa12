import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from crosswind.llm.queries import read_corpus_table, document_shards
from crosswind.llm.sharding import assign_shards, write_shards
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    with_clashing_columns,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    target_size = shard_sizes.total() / num_shards
    tolerance = max(0.01 * target_size, max(row.size for row in rows) / 2)
    assert all(
        abs(
            sum(shard_sizes[shard] for shard in range(boundary))
            - boundary * target_size
        )
        <= tolerance
        for boundary in range(num_shards)
    )


def test_hot_key_is_split_regardless_of_input_partitioning(spark):
    rng = random.Random(10)
    hot_text = generate_prose(rng, 60)
    docs = documents(
        spark,
        [
            *(generate_prose(rng, rng.randint(1, 90)) for _ in range(4000)),
            *[hot_text] * 2000,
            *["pair"] * 2,
        ],
    )
    rows = assign_shards(docs.repartition(8), 12, range_bytes=4000).collect()
    assert_balanced_and_contiguous(rows, 12)
    assert len({row.shard for row in rows if row.text == hot_text}) >= 4
    assert len({row.shard for row in rows if row.text == "pair"}) == 1
    assert sorted(
        assign_shards(docs.repartition(3), 12, range_bytes=4000).collect()
    ) == sorted(rows)


def test_hot_key_with_identical_rows_is_split(spark):
    rng = random.Random(11)
    texts = [generate_prose(rng, 30) for _ in range(900)]
    docs = documents(
        spark,
        [*texts, *["no id " * 40] * 900, *["again " * 40] * 900],
        [*range(900), *[None] * 900, *[7] * 900],
    )
    rows = assign_shards(
        with_clashing_columns(docs.repartition(5), "key", "tie", "bytes"), 12
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        map(tuple, docs.collect())
    )
    assert_balanced_and_contiguous(rows, 12)


def test_written_shards_are_sorted_by_custom_key(spark, tmp_path):
    docs = documents(
        spark, ["x" * (i % 50) for i in range(500)], [None, *range(-200, 299)]
    )
    write_shards(
        assign_shards(docs, 3, key=col("doc_id")),
        str(tmp_path / "out"),
        rows_per_file=60,
    )
    ids_per_file = [
        pq.read_table(path)["doc_id"].to_pylist()
        for path in sorted(tmp_path.glob("out/*/*/*.parquet"))
    ]
    assert [doc_id for ids in ids_per_file for doc_id in ids] == [
        None,
        *range(-200, 299),
    ] and max(map(len, ids_per_file)) == 60


def test_edge_case_rows_and_empty_tables(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000, "again", "again"]
    docs = documents(spark, texts, [*range(len(texts) - 2), None, None])
    rows = assign_shards(
        with_clashing_columns(docs, "size", "shard", "key", "range", "tie"), 24
    ).collect()
    assert Counter((row.text, row.size, row.key) for row in rows) == Counter(
        (text, len((text or "").encode()) + 8, "mine") for text in texts
    )
    assert_balanced_and_contiguous(rows, 24)
    assert assign_shards(docs.limit(0), 24).collect() == []


def test_sample_documents_are_sharded_without_python_udfs(spark, medium_dir):
    shards_df = document_shards(spark, medium_dir)
    rows_by_id = collect_by_id(shards_df)
    assert_balanced_and_contiguous(rows_by_id.values(), 24)
    for doc in read_corpus_table(spark, medium_dir, "documents").collect():
        assert rows_by_id[doc.doc_id][1:4] == (
            len(doc.text.encode()) + 8,
            zlib.crc32(doc.text.encode()),
            "bytes",
        )
    assert not any(
        keyword in get_query_plan(shards_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
