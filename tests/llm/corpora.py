"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "bytes",
    "spans",
    "n",
    "label",
    "size",
    "block",
    "kept",
    "a.b `c`",
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator:
    """Generates sentences of synthetic words with a Zipf-like distribution."""

    def __init__(self, seed=0, syllables="ba ne lo mi ru sa te vé ko an"):
        self.random = random.Random(seed)
        vocab_rng = random.Random(syllables)
        syllable_list = syllables.split()
        self._words = [
            "".join(vocab_rng.choices(syllable_list, k=1 + min(i // 8, 2)))
            for i in range(600)
        ]
        self._weights = [1 / (i + 3) for i in range(600)]

    def words(self, num_words):
        return self.random.choices(self._words, self._weights, k=num_words)

    def text(self, num_words):
        separators = self.random.choices([" ", ". ", ".\n"], [20, 2, 1], k=num_words)
        return (
            "".join(map(str.__add__, self.words(num_words), separators)).rstrip(". \n")
            + "."
        )

    def edited(self, text, num_edits):
        words = words_of(text)
        for _ in range(num_edits):
            words[self.random.randrange(len(words))] = (
                f"edit{self.random.randrange(10**6)}"
            )
        return " ".join(words)


def make_edge_case_rows():
    """Build rows with nulls, empty and long texts, duplicate rows/IDs/texts and shared passages."""
    generator = TextGenerator(1)
    shared_passage = generator.text(70)
    duplicate_text = generator.text(120)
    repeated_passage = generator.text(60)
    texts = [
        *(None, "", " \t\r\n", "one", "two words", "\x00 \x00\x1c a b 　 \U0001f600"),
        *(duplicate_text, duplicate_text, duplicate_text.replace(" ", "\t ")),
        *(generator.edited(duplicate_text, 1), generator.edited(duplicate_text, 9)),
        *(
            f"{generator.text(30)} {shared_passage} {generator.text(40)}"
            for _ in range(4)
        ),
        f"{repeated_passage} {generator.text(25)} {repeated_passage}",
        "la " * 400,
        "é" * 300
        + " <|endoftext|> #1 & $2\n\nsame line\n \nsame line\n \nsame line\r\n",
        "x" * 5_000,
        generator.text(30_000) + " " + shared_passage,
        *(generator.text(generator.random.randrange(15, 300)) for _ in range(30)),
    ]
    langs = ["en", "en", "en", None]
    sources = ["web", "web", "books", None, "Émile", "Zed"]
    rows = [(100 - 3 * i, t, langs[i % 4], sources[i % 6]) for i, t in enumerate(texts)]
    duplicate_row = (500, generator.text(80), "en", "web")
    return [
        *rows,
        *(duplicate_row, duplicate_row, duplicate_row),
        (500, generator.text(50), "en", "books"),
        (None, duplicate_text, "en", "web"),
        (None, generator.text(45), None, None),
        (None, None, None, None),
    ]


def create_documents_df(spark, rows, partitions=3, clashing=False):
    """Create a documents DataFrame, padding short rows with nulls."""
    padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in padded_rows], SCHEMA
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, table["source"])
    return spark.createDataFrame(table).repartition(partitions)


def sort_rows(rows):
    """Return rows as a sorted list of tuples for comparison. The sort is null-safe."""
    return sorted(map(tuple, rows), key=repr)
