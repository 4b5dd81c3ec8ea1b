"""Test corpus builders. All texts, pages and URLs are synthetic."""

import random
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

# Extra columns whose names collide with those that the operators use or add.
CONFLICTING_COLUMNS = (
    *(
        "shard",
        "slot",
        "rank",
        "weight",
        "key",
        "key_range",
        "count",
        "curve_index",
        "c0",
        "c1",
    ),
    *(
        "ids",
        "run",
        "start",
        "length",
        "piece",
        "pool",
        "offset",
        "sequence_id",
        "node",
        "root",
    ),
    *(
        "fingerprint",
        "component_id",
        "row_key",
        "copy",
        "kept",
        "score",
        "rejected",
        "lang_pred",
    ),
    *(
        "entropies",
        "sketch",
        "address",
        "payload",
        "size",
        "digest",
        "vector",
        "with.dot",
    ),
    *(
        "leaf",
        "subroot",
        "proof",
        "group",
        "entry",
        "tree",
        "index",
        "n_tokens",
        "n_bytes",
        "item",
    ),
)

_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

SYLLABLES = {
    "aa": "ka lo mi nu pe ta ri so ve du ga be".split(),
    "bb": "sch ung ber ei ach tz pf ür keit lich ge ön".split(),
    "cc": "жу ра ни ко ле ты пра вос ми да не зо".split(),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "a",
        "two words",
        "One TWO three",
        "12345 67.8 !?",
    ),
    *(
        "tail\n\n",
        "Next",
        "a  b   c\n\n\nd \n e",
        "don't I'LL we've 'tis x'y",
        "nul\x00 \x1c x",
    ),
    "a\n\n<|endoftext|>\n\nb <|endoftext|><|endoftext|> <|end",
    *("😀 👩\u200d👧 𝔘nicode", "漢字だけの文章です。", "İstanbul ÉCOLE ǅ ß e\u0301"),
    *("x \xa0y \u2003z\x85 \u3000 w", "\u0301\u0301", "\ufeff\ufffd"),
    *("z" * 30_000, " " * 5_000 + "end", "ab" * 700),
]


def generate_text(rng, num_words, lang="aa"):
    """Generate random sentences in a synthetic language."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
    return " ".join(sentences)


def odd_corpus():
    """Generate tables with nulls, empty and very long values, ties and a large duplicate group."""
    rng = random.Random(5)
    labelled_texts = [(text, None) for text in EDGE_CASE_TEXTS] + [
        (None, "aa"),
        ("123", "digits"),
    ]
    labelled_texts += [
        (generate_text(rng, rng.randint(30, 400), lang), lang)
        for lang in list(SYLLABLES) * 20
    ]
    labelled_texts += [(generate_text(rng, 40_000), "aa")] + [
        (generate_text(rng, 90), "aa")
    ] * 40
    rng.shuffle(labelled_texts)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(labelled_texts))]
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": rng.choice([None, "", "web", "web", "bücher"]),
            "n_chars": None if text is None else len(text),
        }
        for doc_id, (text, lang) in zip(ids, labelled_texts)
    ]

    bodies = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *["é" * 500, "x" * 999, "<p>\r\n\r\nWARC/1.1\r\n" * 90] * 3,
    ]
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: revisit",
        "http://example.org/é?q=: 1",
    ]
    pages = [
        {"page_id": page_id, "url": rng.choice(urls), "html": html}
        for page_id, html in zip(ids, bodies)
    ]

    vectors = generate_clustered_vectors(
        np.random.default_rng(5), clusters=12, size=5, noise=0.01
    ).tolist()
    vectors += [vectors[0]] * 30 + [
        [3 * value for value in vectors[1]],
        [1e38] * 32,
        [1e-38] * 32,
    ]
    vectors += [
        None,
        [],
        [0.0] * 32,
        [None] * 32,
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, 2.0],
    ] * 2
    embeddings = [
        {
            "vec_id": vec_id,
            "embedding": vector,
            "label": rng.choice([None, 1, 2, 2, 2, 2]),
        }
        for vec_id, vector in zip(ids, vectors)
    ]
    questions = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 12, lang) for lang in list(SYLLABLES) * 3),
    ]
    benchmark_items = [
        {"item_id": item_id, "text": text} for item_id, text in zip(ids, questions)
    ]
    return {
        "documents": documents,
        "pages": pages,
        "embeddings": embeddings,
        "benchmark": benchmark_items,
    }


def generate_clustered_vectors(rng, clusters, size, noise, dim=32):
    """Generate ``size`` noisy vectors around each of ``clusters`` random unit centroids."""
    centroids = np.repeat(rng.normal(size=(clusters, dim)), size, axis=0)
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids + rng.normal(0, noise, centroids.shape)


def write_corpus(folder, **tables):
    """Write each corpus table with ``CONFLICTING_COLUMNS`` added. Omitted tables are empty."""
    for name, columns in _TABLE_SCHEMAS.items():
        schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
        rows = [
            dict.fromkeys(CONFLICTING_COLUMNS, "clash") | row
            for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def create_documents_df(spark, texts, ids=None):
    """Create a DataFrame of ``texts``, numbered from 0 unless ``ids`` are given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def create_malformed_documents_df(spark):
    """Create documents with null IDs, duplicate rows, one ID with two texts, and invalid UTF-8."""
    rows = [(None, b"no id at all"), (None, None), (7, b"same row"), (7, b"same row")]
    rows += [(7, b"another text here"), (3, b"bad \xff\xc3 bytes")]
    raw_df = spark.createDataFrame(rows, "doc_id bigint, text binary")
    return raw_df.withColumns({"text": col("text").cast("string"), "lang": lit("aa")})


def pack_ids(ids):
    """Serialize IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, by label propagation."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
