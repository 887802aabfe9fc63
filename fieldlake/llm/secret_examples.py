"""Generate training data for the secret tagger using weak supervision and data augmentation.

Corpus excerpts are labelled with the regex patterns. A tagger trained on those labels alone would
only relearn the patterns, so the data is augmented with random secrets in other formats and
contexts, and with hard negatives. All injected values are synthetic; none is a real credential.
"""

import random
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame

from fieldlake.llm.corpus import sample_by_hash, map_text_batches, text_column
from fieldlake.llm.secret_scan import find_pattern_matches
from fieldlake.sources.workspace import materialize

EXCERPT_CHARS = 160

# Config key names for credentials and for non-sensitive values.
_SECRET_NAMES = (
    """password passwd pwd passphrase secret client_secret token auth_token api_key
    apikey access_key private_key credentials auth""".split()
)
_HARMLESS_NAMES = (
    "name user id count version port host path title date timeout mode url".split()
)

# Templates for key-value assignments and for inline mentions of credentials.
_ASSIGNMENT_TEMPLATES = (
    "{name}={}",
    '{name} = "{}"',
    "{name}: {}",
    '"{name}": "{}",',
    "--{name}='{}'",
)
_MENTION_TEMPLATES = ("{}", "{}", "Authorization: Bearer {}", "key {}.", "({})")

# Alphabets and prefixes used by machine-generated credentials.
_ALPHANUMERIC = string.ascii_letters + string.digits
_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + string.digits,
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "_-",
)
_PREFIXES = ("", "", "", "", "ghp_", "sk-", "sk_live_", "xoxb-")

_SECRET_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def generate_weakly_labelled_examples(
    docs: DataFrame, max_examples: int = 4_000
) -> DataFrame:
    """Generate up to ``max_examples`` examples for ``train_secret_tagger``, one per document."""
    sample = sample_by_hash(docs.select(text_column()), max_examples, "text")
    schema = "text string, secrets array<struct<start: long, end: long>>"
    return materialize(map_text_batches(sample, _generate_example_batch, schema))


def _generate_example_batch(batch: pa.RecordBatch) -> dict:
    texts, secrets = zip(*map(_build_augmented_excerpt, batch["text"].to_pylist()))
    texts = pa.array(texts, pa.string())
    for spans, matches in zip(secrets, find_pattern_matches(texts)):
        for _, match in matches:
            start, end = match.span("value")
            if not any(
                start < span_end and span_start < end for span_start, span_end in spans
            ):
                spans.append((start, end))
    return {"text": texts, "secrets": pa.array(secrets, _SECRET_SPANS_TYPE)}


def _build_augmented_excerpt(text: str) -> tuple[str, list[tuple[int, int]]]:
    """Return an excerpt (prose with one injected value, or config lines) and its secret spans."""
    rng = random.Random(text)
    start = rng.randrange(max(len(text) - EXCERPT_CHARS, 0) + 1)
    words = text[start : start + EXCERPT_CHARS].split()[1:-1]
    vocabulary = [word for word in words if word.isalpha()] or _HARMLESS_NAMES
    is_prose = rng.random() < 0.75
    separator = " " if is_prose else "\n"
    parts = [(word, "", separator) for word in words] if is_prose else []
    for _ in range(1 if is_prose else 4):
        prefix, secret, suffix = (
            _generate_secret if rng.random() < 0.5 else _generate_hard_negative
        )(rng, vocabulary)
        parts.insert(rng.randint(0, len(parts)), (prefix, secret, suffix + separator))

    excerpt, spans = "", []
    for prefix, secret, suffix in parts:
        excerpt += prefix
        if secret:
            spans.append((len(excerpt), len(excerpt) + len(secret)))
        excerpt += secret + suffix
    return excerpt, spans


def _generate_secret(
    draw: random.Random, vocabulary: list[str]
) -> tuple[str, str, str]:
    characters = draw.choices(draw.choice(_ALPHABETS), k=draw.randint(16, 64))
    value = draw.choice(_PREFIXES) + "".join(characters)
    if draw.random() < 0.5:
        prefix, suffix = draw.choice(_MENTION_TEMPLATES).split("{}")
        return prefix, value, suffix
    if draw.random() < 0.4:
        value = draw.choice(vocabulary) + str(draw.randrange(10**4))
    return _generate_assignment(draw, _SECRET_NAMES, value)


def _generate_hard_negative(
    draw: random.Random, vocabulary: list[str]
) -> tuple[str, str, str]:
    word_a, word_b, number = *draw.choices(vocabulary, k=2), draw.randrange(
        10 ** draw.randint(1, 16)
    )
    value = draw.choice(
        [
            word_a,
            str(number),
            f"{word_a}{number % 100}",
            f"{word_a}_{word_b}",
            f"{word_a}{word_b.title()}",
            f"{word_a}{word_b}".upper(),
            f"{word_a}.{number % 100}@{word_b}{number % 7}.example",
            f"https://{word_a}.example/{word_b}/{number % 1000}",
            ".".join(str(draw.randrange(256)) for _ in range(draw.randint(2, 4))),
            f"20{number % 30:02}-{number % 12 + 1:02}-{number % 28 + 1:02}",
            str(uuid.UUID(int=draw.getrandbits(128))),
            f"{draw.choice(_SECRET_NAMES)} {word_b}",
        ]
    )
    if draw.random() < 0.5:
        value = "".join(
            _generate_assignment(draw, [*_HARMLESS_NAMES, *vocabulary], value)
        )
    return value, "", ""


def _generate_assignment(
    draw: random.Random, names: list[str], value: str
) -> tuple[str, str, str]:
    name = draw.choice([str.lower, str.lower, str.upper, str.title])(draw.choice(names))
    prefix, suffix = draw.choice(_ASSIGNMENT_TEMPLATES).split("{}")
    return prefix.format(name=name), value, suffix
