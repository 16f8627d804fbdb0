"""Small test corpora. All texts, names and numbers are synthetic."""

import os
import random

import pyarrow as pa
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
TOKENIZER_FILE = f"{TOKENIZER_DIR}/byte_bpe_50k.json"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "12345 !!!",
    "  two   spaces\n\n and lines \n",
    "it's they'll I'M 'd ''s",
    "a   b 　c   d \u0085e \x1c f\x00g",
    "naïve café Straße İstanbul 日本語のテキスト、句読点。🙂🙂 é́",
    "before<|endoftext|> <|endoftext|> after",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """count size rest digest run holder rank bytes point place first end row before range
    bucket component kept n other_id ids start offset length score found lang excerpt pos shard slot
    vector member key id document statistics label x _slice _hot""".split()


def generate_random_text(seed, num_words, vocabulary=50_000):
    """Generate a text of random words. Texts with different seeds share almost no shingles."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edited(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows with edge-case and long texts, a duplicate and a null ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(1, 150_000),
        "x" * 20_000,
        "tie",
        "tie",
    ]
    return [
        *enumerate(texts),
        (-7, "said twice"),
        (-7, "said twice"),
        (None, "has no id"),
    ]


def make_documents_df(spark, rows, num_partitions=3):
    """Build a DataFrame of ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return add_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def add_conflicting_columns(df):
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def get_reference_token_ids(texts, eos_id, path=TOKENIZER_FILE):
    """Encode each full text with the tokenizers library and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]
