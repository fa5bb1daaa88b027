"""Naive reference implementations of the reports, computed from lists of ``(doc_id, text)``."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import sentencepiece
import tokenizers
import zstandard

from tests.brute_force import component_labels


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def load_reference_byte_bpe():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def load_reference_sentencepiece():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def repeated_byte_masks(texts, width):
    """Yield a mask per text marking the bytes covered by a window that occurs more than once in the corpus."""
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for text in texts:
        mask = [False] * len(text)
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                mask[start : start + width] = [True] * width
        yield mask


def repeated_span_report(docs):
    texts = [text.encode() for _, text in docs]
    for (doc_id, _), text, mask in zip(docs, texts, repeated_byte_masks(texts, 200)):
        deduplicated = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        yield doc_id, len(text), sum(mask), sum(
            is_repeated for is_repeated, _ in groupby(mask)
        ), sha256(deduplicated)


def round_trip_report(docs):
    tokenizer = load_reference_byte_bpe()
    for doc_id, text in docs:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        yield doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(
            tokenizer.decode(ids, skip_special_tokens=False)
        )


def token_count_report(docs):
    tokenizer = load_reference_sentencepiece()
    for doc_id, text in docs:
        n_tokens = len(tokenizer.encode(text))
        yield doc_id, len(text.encode()), n_tokens, n_tokens > 4096


def pattern_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        doubled = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
        return sum(digit - 9 * (digit > 9) for digit in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def personal_data_report(docs):
    for doc_id, text in docs:
        spans = pattern_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        yield doc_id, *counts, sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )


def near_duplicate_report(docs):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row, (_, text) in enumerate(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row)
    candidates = {
        pair
        for rows in set(map(tuple, inverted_index.values()))
        for pair in combinations(rows, 2)
    }
    edges = [
        (a, b)
        for a, b in candidates
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = component_labels(edges, len(docs))
    ids = defaultdict(list)
    for label, (doc_id, _) in zip(labels, docs):
        ids[label] += [] if doc_id is None else [doc_id]
    for label, shingles, (doc_id, _) in zip(labels, shingle_sets, docs):
        yield doc_id, len(shingles), min(ids[label], default=None), doc_id == min(
            ids[label], default=None
        )


def exact_duplicate_report(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    for content, ids in groups.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, sha256(content))
            for doc_id in ids
        )


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_item in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_item in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_item != target_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def spelling_variants(words, min_length=6, min_count=5, min_ratio=5):
    """Return ``(word, form, root, n, n_near, form_n)`` rows by enumerating each word's single-character edits."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if word and len(word) >= min_length and n >= min_count
    }
    alphabet = {"", *"".join(counts)}
    neighbors = {}
    forms = {}
    for word in counts:
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        neighbors[word] = counts.keys() & {
            prefix + letter + suffix for prefix, suffix in splits for letter in alphabet
        } - {word}
        best = max(sorted(neighbors[word]), key=counts.get, default=None)
        forms[word] = (
            best if best and counts[best] >= min_ratio * counts[word] else None
        )

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    ]


def letter_runs(text):
    return re.findall("[a-zÀ-ÿ]+", ascii_lower(text))


def spelling_report(docs):
    return spelling_variants(word for _, text in docs for word in letter_runs(text))


def trie_nodes(conversations):
    """Yield the trie nodes for ``conv_id -> [(role, text), ...]`` by enumerating every conversation prefix."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].add(prefix)
    leaf_counts, words_saved = {}, {}
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        leaf_counts[prefix] = sum(leaf_counts[child] for child in children[prefix]) or 1
        words_saved[prefix] = (
            sum(words_saved[child] for child in children[prefix])
            + (len(ids_by_prefix[prefix]) - 1) * n_words
        )
    for prefix, ids in ids_by_prefix.items():
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        terminal_ids_hash = sha256(
            ",".join(
                str(conv_id)
                for conv_id in ids
                if len(conversations[conv_id]) == len(prefix)
            )
        )
        yield ids[0], len(prefix), parent, len(ids), len(children[prefix]), leaf_counts[
            prefix
        ], words_saved[prefix], terminal_ids_hash


def license_report(docs):
    """Yield license report rows with the columns up to and including ``base_labels``."""
    licenses = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    for doc_id, text in docs:
        words = split_words(text)
        matches = [
            (start, label)
            for name, label in licenses.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def contamination(docs, items):
    """Yield contamination report rows by matching each document's word n-grams against all benchmark windows."""

    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
        )

    windows = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            windows.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        spans = (
            (start, start + size)
            for size in set(map(len, windows))
            for start in range(len(words) - size + 1)
        )
        hits = [(start, end) for start, end in spans if words[start:end] in windows]
        n_hit = len({position for hit in hits for position in range(*hit)})
        item_ids = sorted(
            map(
                str,
                {
                    item_id
                    for start, end in hits
                    for item_id in windows[words[start:end]]
                }
                - {None},
            )
        )
        yield doc_id, len(words), n_hit, len(item_ids), hashlib.sha256(
            ",".join(item_ids).encode()
        ).hexdigest(), n_hit > 0


def quality_scores(good, bad, good_share, texts):
    """Score texts with a reference implementation of the compression classifier.

    Every third text of each class is held out for calibration. The rest must be small enough to use
    directly as that class's compression dictionary.
    """

    def get_compressed_size(text, samples):
        dictionary = zstandard.ZstdCompressionDict(
            "".join(sample for i, sample in enumerate(samples) if i % 3).encode()
        )
        compressor = zstandard.ZstdCompressor(9, dictionary, write_dict_id=False)
        n_blocks = -(-len(text) // 1024)
        blocks = (
            text[len(text) * i // n_blocks : len(text) * (i + 1) // n_blocks]
            for i in range(n_blocks)
        )
        return sum(len(compressor.compress(block)) for block in blocks)

    def get_compression_gain(text, prior):
        text = text.encode()
        return (
            get_compressed_size(text, bad)
            - get_compressed_size(text, good)
            + 128 * prior
        ) / (len(text) + 128)

    prior = np.median(
        [
            get_compression_gain(text, 0)
            for text in (good if good_share >= 0.5 else bad)[::3]
        ]
    )
    n_good, n_bad, coefficients = len(good[::3]), len(bad[::3]), np.zeros(2)
    features = np.array(
        [(get_compression_gain(text, prior), 1) for text in good[::3] + bad[::3]]
    )
    targets = np.array(
        [(n_good + 1) / (n_good + 2)] * n_good + [1 / (n_bad + 2)] * n_bad
    )
    weights = np.array(
        [good_share / n_good] * n_good + [(1 - good_share) / n_bad] * n_bad
    )
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        coefficients -= np.linalg.solve(hessian, weights * (probs - targets) @ features)
    return [
        (
            1 / (1 + np.exp(-coefficients @ (get_compression_gain(text, prior), 1)))
            if text
            else 0.0
        )
        for text in texts
    ]
