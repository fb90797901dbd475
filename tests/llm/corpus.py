"""Small synthetic corpora and pure-Python reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "ba ke lo mi nu ra se ti vo zu an el ö é".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def make_documents_table(rows):
    """Build an Arrow table from texts or from (id, text, lang, source) tuples."""
    indexed_rows = enumerate(rows)
    rows = [
        row if isinstance(row, tuple) else (doc_id, row, "en", "web")
        for doc_id, row in indexed_rows
    ]
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows_with_length], SCHEMA
    )


def documents(spark, rows):
    return spark.createDataFrame(make_documents_table(rows)).coalesce(2)


def labels(spark, quality_by_id):
    columns = {"doc_id": list(quality_by_id), "quality": list(quality_by_id.values())}
    return spark.createDataFrame(
        pa.table({k: pa.array(v, pa.int64()) for k, v in columns.items()})
    )


def collect_by_id(df, *columns, key="doc_id"):
    """Collect a dict mapping each id to its column value, or to a tuple for multiple columns."""
    rows = df.select(key, *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def prose(rng, length):
    """Generate sentences totaling ``length`` random pseudo-words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, length, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def junk(rng, length):
    """Generate low-quality text by adding a kind of noise typical of crawled web pages."""
    words = prose(rng, length).split()
    return rng.choice(
        [
            " | ".join(words),
            " ".join(word + rng.choice("#$%&*") * 3 for word in words),
            " ".join(word.upper() + "!!" for word in words),
            " ".join(word for word in words[: length // 4] for _ in range(4)),
        ]
    )


def make_quality_labeled_texts(seed, count):
    """Return texts, about a quarter of them low quality, and their quality labels by id."""
    rng = random.Random(seed)
    quality_by_id = {doc_id: int(rng.random() > 0.25) for doc_id in range(count)}
    texts = [
        (prose if is_good else junk)(rng, rng.randint(40, 200))
        for is_good in quality_by_id.values()
    ]
    return texts, quality_by_id


def split_words(text, fold=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if fold else {}),
    )


def runs(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def base_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(runs(words, 5))
    repeat_starts = [
        i for i, ngram in enumerate(runs(words, 5)) if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(5)}),
    )


def connected_components(ids, edges):
    """Map each id to the minimum id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
