"""Small test corpora. All texts are synthetic."""

import os
import random

from pyspark.sql.functions import lit

from tests.helpers import make_df

SYLLABLES = "ka lo mi ne ru sa ti vo ze bu da fe gi ho ju".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "x",
    "  two  spaces\tand a tab \n",
    "Ünïcödé ß İ ΣΑΣ J̌ é ́ ﬁ ① ｆｕｌｌ ㌀ ¨",
    "日本語のテキスト、😀🦩 𠜎",
    "no break space​﻿ \x00nul\x01 \x1c\x85",
    "▁literal ▁▁ marks▁",
    "It's <s> <unk> </s> don't <|endoftext|> a<|ENDOFTEXT|>b 12,345.6 end.'s x!!y ≮",
    "w" * 3000,
]


def words(rng, count, syllables=SYLLABLES):
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng, word_count, syllables=SYLLABLES):
    sentences = [
        " ".join(words(rng, rng.randint(4, 12), syllables)).capitalize() + "."
        for _ in range(word_count // 8 + 1)
    ]
    return " ".join(sentences)


def generate_long_text(word_count=200_000):
    """Generate more text than a task processes in one chunk."""
    return generate_prose(random.Random(0), word_count)


def documents(spark, texts, ids=None):
    return make_df(
        spark,
        "doc_id bigint, text string",
        list(zip(range(len(texts)) if ids is None else ids, texts)),
    )


def with_clashing_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in [*names, "odd.name"]})


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def get_vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
