"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(text)
    return {
        tuple(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))
    } - {()}


def is_similar(left: set, right: set, threshold: float) -> bool:
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def find_similarity_classes(sets: dict[int, set], threshold: float) -> list[tuple]:
    """Return (id, set size, smallest id in its component, degree) by comparing all pairs."""
    neighbours = {doc_id: set() for doc_id in sets}
    for left, right in combinations(sets, 2):
        if is_similar(sets[left], sets[right], threshold):
            neighbours[left].add(right)
            neighbours[right].add(left)
    component = {}
    for root in sorted(sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component:
                component[doc_id] = root
                stack += neighbours[doc_id]
    return [
        (doc_id, len(sets[doc_id]), component[doc_id], len(neighbours[doc_id]))
        for doc_id in sorted(sets)
    ]


def remove_repeated_substrings(
    texts: dict[int, str | None], length: int
) -> list[tuple]:
    """Return (id, byte count, removed spans, kept bytes), removing windows seen in earlier docs."""
    seen_windows, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        removal_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[i : i + length] = b"x" * length
        seen_windows.update(windows)
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return rows


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(float, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def without_repeated_windows(texts: dict[int, str | None], window: int) -> list[tuple]:
    """Return (id, word count, removed count, removed spans, kept text) by counting all windows."""
    doc_words = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    doc_ngrams = {
        doc_id: [tokens[i : i + window] for i in range(len(tokens) - window + 1)]
        for doc_id, tokens in doc_words.items()
    }
    ngram_counts = Counter(ngram for ngrams in doc_ngrams.values() for ngram in ngrams)
    rows = []
    for doc_id in sorted(texts):
        removal_mask = bytearray(len(doc_words[doc_id]))
        for i, ngram in enumerate(doc_ngrams[doc_id]):
            if ngram_counts[ngram] > 1:
                removal_mask[i : i + window] = b"x" * window
        kept_text = b" ".join(
            word
            for word, removed in zip(doc_words[doc_id], removal_mask)
            if not removed
        ).decode()
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        rows.append(
            (doc_id, len(removal_mask), removal_mask.count(b"x"), spans, kept_text)
        )
    return rows


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into an ordered (role, text) list per conversation."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in turns.items()
    }


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build the trie report rows by recursively grouping conversations on their next turn."""
    rows = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, n_tokens: int
    ) -> tuple[int, int]:
        children, terminal_ids = defaultdict(list), []
        for conv_id in conv_ids:
            turns = conversations[conv_id]
            (children[turns[depth]] if depth < len(turns) else terminal_ids).append(
                conv_id
            )
        child_stats = [
            visit(child_ids, depth + 1, conv_ids[0], len(words(text)))
            for (_, text), child_ids in children.items()
        ]
        n_leaves = sum(count for count, _ in child_stats) or 1
        tokens_saved = (len(conv_ids) - 1) * n_tokens + sum(
            count for _, count in child_stats
        )
        digest = sha256(",".join(map(str, terminal_ids)).encode()).hexdigest()
        stats = len(conv_ids), len(children), n_leaves, tokens_saved
        rows.append((conv_ids[0], depth, parent, *stats, digest, n_tokens))
        return n_leaves, tokens_saved

    if conversations:
        visit(sorted(conversations), 0, None, 0)
    return sorted(rows)


def find_spelling_variants(
    occurrences: list[str], min_length=6, min_count=5, ratio=5
) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) by trying every single-character edit."""
    counts = Counter(word for word in occurrences if word and len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    letters = {"", *"".join(counts)}
    neighbours = {}
    forms = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + gap :]) for i in range(len(word) + 1) for gap in (0, 1)
        ]
        edits = (
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        )
        neighbours[word] = {candidate for candidate in edits if candidate in counts} - {
            word
        }
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = best if best and counts[best] >= ratio * n else None

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms[word]),
        )
        for word, n in sorted(counts.items())
    ]


def remove_repeated_lines(texts: dict[int, str | None]) -> list[tuple]:
    """Return (id, line count, dropped count, digest of kept text) using an inverted line index."""
    doc_lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    docs_by_line = defaultdict(set)

    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    for doc_id, lines in doc_lines.items():
        for line in lines:
            docs_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids)
        for line, ids in docs_by_line.items()
        if len(line) >= 20 and len(ids) > 2
    }
    rows = []
    for doc_id in sorted(texts):
        kept_lines = [
            line
            for line in doc_lines[doc_id]
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        digest = sha256("\n".join(kept_lines).encode()).hexdigest()
        rows.append(
            (
                doc_id,
                len(doc_lines[doc_id]),
                len(doc_lines[doc_id]) - len(kept_lines),
                digest,
            )
        )
    return rows


def classify_url(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    """Return (host, path, rule, verdict) by checking every rule and taking the longest match."""
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )
