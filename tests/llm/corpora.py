"""Small test corpora. All texts, addresses and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_metadata _salt a.b block digest draw features group kept label length locator node offset "
    "rejected root row segment shard size slot spans text_hash"
).split()

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
        | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    ),
    "benchmark": pa.schema(
        {"item_id": pa.int64(), "text": pa.string(), "terms": pa.int64()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "label": pa.string()}
    ),
    "pages": pa.schema(
        {
            "page_id": pa.int64(),
            "url": pa.string(),
            "html": pa.string(),
            "text": pa.int64(),
        }
    ),
}


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioulmnrstüé", k=rng.randint(2, 7))) for _ in range(count)
    ]


def make_prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def make_junk_text(count: int, seed: int) -> str:
    return "!!$$ ".join(words(count, seed)).upper()


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential IDs starting at 0."""
    table = pa.table(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table, "doc_id long, text string")


def make_edge_case_tables() -> dict[str, list[dict]]:
    item_text = make_prose(30, 1)
    passage = make_prose(60, 2)
    original = make_prose(200, 3)
    documents = [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "?!"),
        (5, original),
        (6, original),
        (7, original + " and a new ending"),
        (8, make_prose(50, 4)),
        (8, make_prose(50, 4)),
        (9, make_prose(50, 5)),
        (9, f"{make_prose(20, 6)} {item_text.replace('a', 'A')}"),
        (None, make_prose(40, 7)),
        (None, f"{make_prose(40, 8)}\n{item_text}"),
        (-(2**63), f"{make_prose(25, 9)} {passage}\r\n{make_prose(25, 10)}"),
        (
            2**63 - 1,
            f"{make_prose(60_000, 11)} {passage} {item_text} token=0123456789abcdef01234567 a@b.cd",
        ),
        (10, "😀 ΣΑΣ İ <|endoftext|> é\x00 Two Words; 😀 secret: hunter22 10.0.0.1"),
        *((n, make_prose(40, n)) for n in range(20, 50)),
        *((n, make_junk_text(40, n)) for n in range(50, 62)),
    ]
    extra_columns = {name: f"own {name}" for name in CONFLICTING_COLUMNS}
    items = [
        (1, item_text),
        (10, item_text),
        (10, item_text),
        (2, "two words"),
        (3, None),
        (4, ""),
        (5, "--"),
    ]
    labels = [(n, int(n < 50)) for n in range(20, 62, 2)]
    labels += [(20, 1), (21, None), (None, 0), (99, 1)]
    pages = [(1, None), (2, ""), (None, "<p>Hello"), (3, "<p>Twice"), (3, "<p>Twice")]
    return {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": ("en", None)[n % 2],
                **extra_columns,
            }
            | {"source": ("a", "b", None)[n % 3]}
            for n, (doc_id, text) in enumerate(documents)
        ],
        "benchmark": [
            {"item_id": n, "text": text} for n, text in [*items, (None, "hunter22")]
        ],
        "labels": [
            {"doc_id": doc_id, "quality": quality} for doc_id, quality in labels
        ],
        "pages": [
            {"page_id": page_id, "html": html, "text": 7} for page_id, html in pages
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all four tables as Parquet. Any table missing from `tables` is written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
