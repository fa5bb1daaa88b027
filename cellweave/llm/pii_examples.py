"""Synthetic examples for training the PII tagger on an unlabeled corpus.

Synthetic names, credentials and numbers are inserted into corpus passages using templates of their typical
context, and are often repeated elsewhere without that context. Hard negatives are also inserted, without a
label. The original corpus words serve as examples of non-PII text.
"""

import random
import re
import string
from collections.abc import Iterator

from cellweave.llm.pii_patterns import Span, is_card, find_pattern_spans

# Templates with context cues for PII. Placeholders that don't map to a PII kind produce hard negatives.
PHRASES = [
    *(
        f"{title} {{name}}"
        for title in "Mr. Mrs. Ms. Mr Dr. Prof. Herr Frau Monsieur Madame Señor Señora".split()
    ),
    "My name is {name}",
    "Dear {name},",
    "Regards, {name}",
    "Sincerely, {name}",
    "Name: {name}",
    "{name} <{email}>",
    "{email}",
    "Email: {email}",
    "Contact: {email}",
    "write to {email}",
    "mailto:{email}",
    "{ip}",
    "{card}",
    "{phone}",
    *(
        f"{word} {{local_phone}}"
        for word in ("Tel.", "Phone:", "Fax:", "Mobile:", "call")
    ),
    *(
        f"{word}={{secret}}"
        for word in "password passwd pwd token secret api_key".split()
    ),
    *(f'{word} = "{{secret}}"' for word in "password token secret api_key".split()),
    "password: {secret}",
    "Bearer {secret}",
]
HARD_NEGATIVES = [
    "{word}",
    "in {word}",
    "{word} {word}",
    "{shouting}",
    "it is {word}",
    "{number}",
    "{number}",
    "order {number}",
    "version {version}",
    "{version}",
    "{date}",
    "commit {digest}",
    "id={digest}",
    "{digest}",
    "the password is wrong",
    "a secret of",
    "each token in",
    "the name of",
    "call it",
    "my dear friend",
]
# Sentence boundaries, which must not be mistaken for a title followed by a name.
SENTENCE_ENDS = [
    "{short_word}. {word}",
    "{word}. {word}",
    "{plain_word}. {word},",
    "{plain_word}. {word}.",
]
# Published access key formats, recognizable without context cues: (prefix, suffix alphabet, suffix length).
SECRET_KEY_FORMATS = [
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", string.ascii_letters + string.digits, 35),
    ("ghp_", string.ascii_letters + string.digits, 36),
    ("glpat-", string.ascii_letters + string.digits, 20),
    ("sk_live_", string.ascii_letters + string.digits, 24),
]

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}")
_KIND_BY_PLACEHOLDER = {
    kind: kind for kind in "name secret email ip card phone".split()
}
_KIND_BY_PLACEHOLDER |= {"local_phone": "phone", "access_key": "secret"}
_PASSAGE_WORDS = 30
# Every Nth example gets an access key in addition to its other templates, so keys don't displace them.
_EXAMPLES_PER_KEY = 4

_LabeledSegment = tuple[str, str | None]


def generate_synthetic_examples(
    corpus_texts: list[str], n_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield passages from ``corpus_texts`` with synthetic PII inserted, along with the PII spans."""
    rng = random.Random(seed)
    tokenized_texts = [text.split(" ") for text in corpus_texts] or [[]]
    for example_index in range(n_examples):
        words = rng.choice(tokenized_texts)
        start = rng.randrange(max(1, len(words) - _PASSAGE_WORDS))
        # Drop words with digits or addresses: they may be real PII, which must not become a negative example.
        filler_words = [
            word
            for word in words[start : start + _PASSAGE_WORDS]
            if not re.search(r"[0-9@=]", word)
        ]
        filler_words += [
            _random_word(rng)
            for _ in range(rng.randrange(3) if filler_words else _PASSAGE_WORDS)
        ]
        segment_groups = [[(word, None)] for word in filler_words]
        key_templates = [] if example_index % _EXAMPLES_PER_KEY else ["{access_key}"]
        for template in (
            rng.choice(PHRASES),
            rng.choice(HARD_NEGATIVES),
            rng.choice(SENTENCE_ENDS),
            *key_templates,
        ):
            for segments in _generate_mentions(rng, template):
                segment_groups.insert(rng.randint(0, len(segment_groups)), segments)
        yield _assemble_example(segment_groups)


def _generate_mentions(
    rng: random.Random, template: str
) -> Iterator[list[_LabeledSegment]]:
    """Yield the rendered template, then zero or more standalone mentions of its values or of an email's owner."""
    parts = _PLACEHOLDER_PATTERN.split(template)
    username = _random_word(rng)
    segments = [
        (_value(rng, part, username), part) if i % 2 else (part, None)
        for i, part in enumerate(parts)
    ]
    yield [
        (text, _KIND_BY_PLACEHOLDER.get(placeholder)) for text, placeholder in segments
    ]
    for value, placeholder in segments:
        if placeholder == "email":
            value, placeholder = username.title(), "name"
        for _ in range(rng.choice([0, 1, 1, 2]) if placeholder else 0):
            if placeholder in ("name", "word"):
                mention = rng.choice([value, value, value.split()[-1], value.upper()])
            else:
                mention = value.partition(" ")[2] if placeholder == "phone" else value
            prefix = rng.choice(["", "", ". ", "\n"])
            suffix = rng.choice(["", "", ",", ".", "'s"])
            yield [
                (_random_word(rng) + prefix if prefix else "", None),
                (mention, _KIND_BY_PLACEHOLDER.get(placeholder)),
                (suffix, None),
            ]


def _value(rng: random.Random, placeholder: str, username: str) -> str:
    def random_strings(alphabet: str, *lengths: int) -> list[str]:
        return ["".join(rng.choices(alphabet, k=length)) for length in lengths]

    match placeholder:
        case "name":
            return " ".join(
                [*(_random_word(rng) for _ in range(rng.randrange(2))), username]
            ).title()
        case "word":
            return _random_word(rng).title()
        case "short_word":
            return _random_word(rng)[: rng.randint(2, 3)].title()
        case "plain_word":
            return _random_word(rng)
        case "shouting":
            return " ".join(
                _random_word(rng) + rng.choice(["", "", ",", "."])
                for _ in range(rng.randint(2, 12))
            ).upper()
        case "email":
            return f"{username}{rng.choice(['', '.', '_'])}{rng.choice(['', '7', '42'])}@{_random_word(rng)}.example"
        case "ip":
            return ".".join(str(rng.randrange(256)) for _ in range(4))
        case "card":
            payload = rng.choice(["", " ", "-"]).join(
                random_strings(string.digits, 4, 4, 4, 3)
            )
            return next(
                payload + check_digit
                for check_digit in string.digits
                if is_card(payload + check_digit)
            )
        case "phone":
            return f"+{rng.randint(1, 99)} {_value(rng, 'local_phone', username)}"
        case "local_phone":
            return rng.choice(["({}) {}-{}", "{}-{}-{}", "{} {} {}"]).format(
                *random_strings(string.digits, 3, 3, 4)
            )
        case "secret" | "digest":
            alphabet = (
                rng.choice(["abcdef", string.ascii_letters, string.ascii_uppercase])
                + string.digits
            )
            return "".join(
                random_strings(alphabet, rng.choice([7, 11, 17, 31, 39]))
                + random_strings(string.digits, 1)
            )
        case "access_key":
            prefix, alphabet, length = rng.choice(SECRET_KEY_FORMATS)
            return "".join([prefix, *random_strings(alphabet, length)])
        case "version":
            return ".".join(
                str(rng.randrange(rng.choice([20, 999])))
                for _ in range(rng.randint(2, 4))
            )
        case "date":
            return f"{rng.randint(1900, 2099)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    return rng.choice(["", " ", "-"]).join(
        random_strings(
            string.digits, *[rng.choice([3, 4, 4])] * rng.choice([1, 1, 2, 4])
        )
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))


def _assemble_example(
    segment_groups: list[list[_LabeledSegment]],
) -> tuple[str, list[Span]]:
    """Join the segment groups with spaces. A hard negative that happens to match a pattern is labeled as PII."""
    text, spans = "", []
    for segments in segment_groups:
        for segment, kind in segments:
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(segment)))
            text += segment
        text += " "
    return text, find_pattern_spans(text) + spans
