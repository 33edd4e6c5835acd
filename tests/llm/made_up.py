"""Data generators for the corpus tests. All words, toxic terms and languages are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_arrow_table, frame

SYLLABLES = {
    "en": "the ing wh ou ght ly ea sh er st".split(),
    "de": "sch ung keit ü ß ei pf au en ge".split(),
    "fr": "eau é que ç oi è ment aux le ai".split(),
    "es": "ción ñ ado ll rr ue os ía as co".split(),
}
TOXIC_WORDS = [f"grimz{suffix}" for suffix in ("ok", "ax", "ub", "ik")]
INPUT_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}
# Temporary column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    """_results _word _bits _salt _range digest size label draw turn node group row copy
    block leader rank page payload original tokens posterior""".split()
)


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(
    text: str, seed: object, num_edits: int, replacements: Iterable[str] = ()
) -> str:
    """Replace ``num_edits`` random words, drawing from ``replacements`` or generating new words."""
    rng = random.Random(str(seed))
    words = text.split()
    replacements = list(replacements)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(replacements) if replacements else f"x{rng.random()}"
    return " ".join(words)


def generate_corpus(num_docs: int = 400) -> dict[str, list[tuple]]:
    """Generate labeled documents in four languages. Every 7th is toxic and every 11th low quality."""
    documents, labels = [], []
    for doc_id in range(num_docs):
        lang = random.Random(doc_id).choice(["en", "en", "en", *SYLLABLES])
        is_toxic = doc_id % 7 == 0
        is_low_quality = doc_id % 11 == 0
        text = generate_text(doc_id, 40 + doc_id % 90, lang)
        text = replace_random_words(text, doc_id, 3, TOXIC_WORDS) if is_toxic else text
        documents.append(
            (
                doc_id,
                text.replace(" ", " ### ") if is_low_quality else text,
                lang,
                "web",
            )
        )
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return {"documents": documents, "labels": labels}


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, doc_id="bigint", text="string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, all set to "mine"."""
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *extra_names], F.lit("mine"))
    )


def write_input_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
