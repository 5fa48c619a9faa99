"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq

from wireloom.sources.tables import table_path

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted kept label count row lines covered salt least term position length start "
    "sketch bands rank ids host verdict failures spans n_words result"
).split()

_SYLLABLES = "ba do fi gu ka le mo nu pa ri so tu ve zé çi ño".split()


def generate_words(seed, count):
    """Generate ``count`` synthetic words, with almost no n-gram overlap between seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_paragraphs(seed, count):
    """Generate about ``count`` words, with ten words per sentence and three sentences per line."""
    words = generate_words(seed, count)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def table(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns that must not affect results."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    extra_columns = [
        f"'other' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_stored_texts(data_dir, name="documents"):
    """Read a stored table as a dict mapping its first column to its second."""
    arrow_table = pq.read_table(table_path(data_dir, name))
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[1].to_pylist(), strict=True)
    )


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
