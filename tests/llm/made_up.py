"""Synthetic text tables for tests. All texts, chat turns, addresses, numbers and credentials are fictitious."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from cellweave.sources.tables import table_path

LONG, TEXT = pa.int64(), pa.string()
COLUMNS = {
    "documents": {"doc_id": LONG, "text": TEXT, "lang": TEXT},
    "labels": {"doc_id": LONG, "quality": pa.int32()},
    "benchmark": {"item_id": LONG, "text": TEXT},
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
    "conversations": {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT},
}
# Added to every table to test for collisions with column names that the operators use.
CLASHING = (
    "row result id_hash text_hash hash lane node bytes pieces spans cut leaf runs report kept held_out n_bytes "
    "Score n_tokens token_ids n_words lang_pred pii_spans kept_text is_good a.b word words n key depth place template"
).split()

SYLLABLES_BY_LANG = {
    "north": "ka ri to mu se ni po la".split(),
    "south": "ébz ühf ogw ádj yxq ßec ivv".split(),
}


def generate_prose(seed, n_words, lang="north"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANG[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def edited(text, n_edits, seed):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(name, rows):
    """Build an Arrow table from tuples, filling missing trailing values with nulls."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(COLUMNS[name], row)) for row in rows], pa.schema(COLUMNS[name])
    )
    for column in CLASHING:
        arrow_table = arrow_table.append_column(
            column, pa.array([column] * len(rows), TEXT)
        )
    return arrow_table


def documents(spark, texts):
    """Create a DataFrame with only ``doc_id`` and ``text`` columns, numbering the documents from 0."""
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": pa.array(texts, TEXT)})
    )


def write(data_dir, **tables):
    for name in COLUMNS:
        pq.write_table(
            table(name, tables.get(name, [])),
            table_path(data_dir, name),
            row_group_size=16,
        )
    return str(data_dir)


def make_edge_case_tables():
    passage = generate_prose(1, 60)
    base_text = generate_prose(2, 200)
    benchmark_text = generate_prose(3, 25)
    texts = [
        None,
        "",
        " \t\r\n",
        "\n",
        "12 345 -- !!",
        "One two",
        "one  TWO",
        "one\N{NO-BREAK SPACE}two",
        "one two ",
        "one\x0b\x0ctwo\r\n",
        "ÉCOLE ébz",
        "école ébz",
        "nul\x00byte \x1c \x85 \N{LOWER ONE EIGHTH BLOCK}x <s> </s> <unk> <0x41> <|endoftext|> it's '' 🙂🙂 漢字かな",
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "é" * 150 + "x",
        "y" + "è" * 99 + "é" * 101,
        generate_prose(4, 24_000) + " " + passage + " " + generate_prose(5, 3000),
        "z" * 70_001,
        f"{generate_prose(6, 40)} {passage} {generate_prose(7, 40)}",
        f"{passage[:150]}",
        f"{passage[150:]}",
        *(edited(base_text, n_edits, n_edits) for n_edits in (0, 1, 3, 5, 6, 7, 12)),
        base_text.replace(" ", "\n "),
        f"{generate_prose(8, 30)} {benchmark_text.upper().replace(' ', ', ')}! {generate_prose(9, 30)}",
        " ".join(benchmark_text.split()[:9]),
        " ".join(benchmark_text.split()[5:15]) + " so Short, item.",
        "mail a.b+c@d-e.example.org+x@y.zz, x@nodot, 10.0.0.255 1.2.3.256 1.2.3.4.5 0001.2.3.4",
        "4111 1111 1111 1111, 4111-1111-1111-1112; 4111111111111111 5, +1 (555) 010-9999 or +1 23 or +44.20.7946.0000",
        "CC-BY cc by\ncc, by MIT_License; mit licenses, mit\N{NO-BREAK SPACE}license, GNU General Public License",
        *(generate_prose(seed, 80, "south") for seed in range(100, 108)),
        *(generate_prose(seed, 80).replace(" ", "### ") for seed in range(200, 206)),
    ]

    def infer_lang(text):
        return "south" if "ébz" in (text or "") else "north"

    docs = [(2**40 + 7 * i, text, infer_lang(text)) for i, text in enumerate(texts)]
    duplicate = (-5, generate_prose(10, 70), None)
    docs += [
        duplicate,
        duplicate,
        (-5, generate_prose(11, 70), "north"),
        (None, base_text, "north"),
        (None, generate_prose(12, 50)),
        (None, None),
    ]
    labels = [(doc_id, int("###" not in (text or ""))) for doc_id, text, *_ in docs]
    page = f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{generate_prose(13, 30_000)}</article>"
    return {
        "documents": random.Random(0).sample(docs, len(docs)),
        "labels": [*labels, (-5, 0), (-5, None), (2**40, 7), (99, 1)],
        "benchmark": [
            (10, benchmark_text),
            (9, benchmark_text),
            (9, benchmark_text),
            (2, "short ITEM"),
            (3, "..."),
            (4, None),
            (None, "one two"),
        ],
        "pages": [
            (1, "u", None),
            (2, None, ""),
            (None, "u", page),
            (3, "u", "<p>x<"),
            (3, "u", "<p>x<"),
        ],
        "conversations": [
            (1, 0, "user", "hi"),
            (2, None, "user", "hi"),
            (2, 0, None, None),
            (None, 0, "user", "hi"),
        ],
    }
