"""Small synthetic corpora and helpers for the corpus tests."""

import random

import duckdb

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ke li mo nu ra se ti vo zu är ée ño".split()
# Null, empty and blank texts, control characters, combining marks and four-byte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one",
    "Two WORDS",
    "a\x00b\x1fc\x0bd\x0ce\x7ff",
    "İstanbul STRAßE ΣΊΣΥΦΟΣ e\u0301 \u0301 x\u00a0y z",
    "😀 emoji 𝔘nicode 日本語、句読点。",
    "it's <|endoftext|> 12,345.6 (don't!) we'll",
]


def vocabulary(size=3000, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)]


WORDS = vocabulary()


def generate_text(n_words, seed, words=WORDS):
    return " ".join(random.Random(seed).choices(words, k=n_words))


def make_documents_df(spark, texts, ids=None):
    """Build a documents DataFrame from `texts`, numbered from 0 unless `ids` are given."""
    documents = zip(ids or range(len(texts)), texts)
    rows = [
        (doc_id, text, "en", None, text and len(text) or None)
        for doc_id, text in documents
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def add_conflicting_columns(df, *names):
    """Add the named columns plus one whose name needs quoting, all set to the string `extra`."""
    extra_exprs = [f"'extra' AS `{name}`" for name in (*names, "a.b c")]
    return df.selectExpr("*", *extra_exprs)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Arrow", "Pandas")
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "conversations"):
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).fetchall()
