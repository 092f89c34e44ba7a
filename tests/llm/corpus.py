"""A small synthetic test corpus. All text, toxic words, addresses and numbers are fictitious."""

import random

import numpy as np
import pyarrow as pa

TOXIC_WORDS = "grumbleton", "snarfle", "blockwit", "snarflehead"
FOOTER = "Copyright by nobody in particular; all wrongs reversed since the beginning."

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "\n\n",
    "?!",
    "İstanbul ΟΔΟΣ straße é 가 ﬁn 日本語 😀😀 x y\x1fz\x00\x85",
    "It's <|endoftext|>we'll<|startoftext|> <|ENDOFTEXT|> 2024 ½ 'RE",
    "ab" * 3000,
    "ab" * 3000 + "c",
    "a" * 700,
    "b" + "a" * 300,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = "ka", "lo", "mi", "né", "ru", "ta", "vo", "zu", "Pe", "ñi"
    stop_words = "the", "of", "a", "is", "and"
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [generate_text(rng, 1)]
    return " ".join(words)


def generate_texts(seed: int = 0, count: int = 40) -> list[str | None]:
    """Generate texts with exact and near duplicates, shared passages and lines, and edge cases."""
    rng = random.Random(seed)
    passage, texts = generate_text(rng, 60), []
    for _ in range(count):
        text = "\n".join(
            generate_text(rng, rng.randint(3, 60)) for _ in range(rng.randint(1, 4))
        )
        text += rng.choice(
            ["", "", f" {passage} {generate_text(rng, 5)}", f"\n {FOOTER.upper()}\t"]
        )
        texts += [
            text,
            *(
                apply_random_edits(rng, text, rng.randrange(5))
                for _ in range(rng.randrange(3))
            ),
        ]
    texts += [FOOTER, f"{FOOTER}\n{FOOTER}", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4]]
    rng.shuffle(texts)
    return texts


def generate_labelled_texts(count: int, seed: int = 1) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = generate_text(rng, rng.randint(10, 150)).split()
        toxic = int(i % 4 == 0)
        for _ in range(toxic * (2 + len(words) // 50)):
            words.insert(
                rng.randrange(len(words)), rng.choice(TOXIC_WORDS).title() + "!"
            )
        rows.append((" ".join(words), toxic))
    return rows


def generate_chat_turns(count: int, seed: int = 2) -> list[tuple]:
    """Generate (conv_id, turn, role, text) rows with shared prefixes, duplicates and edge cases."""
    rng = random.Random(seed)
    lines = [generate_text(rng, rng.randint(1, 9)) for _ in range(4)] + [
        None,
        "",
        " \n",
    ]
    rows = []
    for conv_id in rng.sample(range(2 * count), count):
        is_duplicate = conv_id % 3 == 0
        for turn in range(3 if is_duplicate else rng.randint(1, 6)):
            text = rng.choice(lines) if rng.random() < 0.8 else generate_text(rng, 5)
            role = ("user", "assistant")[turn % 2]
            noisy_turn = (
                rng.choice([turn] * 8 + [None, 1]),
                rng.choice([role] * 9 + [None]),
                text,
            )
            rows.append(
                (conv_id, *((turn, role, lines[turn]) if is_duplicate else noisy_turn))
            )
    rows += rows[:5]
    rng.shuffle(rows)
    return rows


def tables() -> dict[str, dict]:
    labelled = generate_labelled_texts(200)
    all_texts = [text for text, _ in labelled] + generate_texts()
    ids = [7 * i - 300 for i in range(len(all_texts))]
    vectors = np.random.default_rng(0).normal(size=(420, 4)).round(1).tolist()
    vectors[100:104] = None, [None] * 4, [np.nan, 1, 1, 1], [np.inf, 1, 1, 1]
    vectors[200] = [0.0] * 4
    vectors = pa.array(vectors, pa.list_(pa.float32()))
    urls = [
        None,
        "",
        "example.org/es/",
        "https://example.org",
        "https://WWW.Example.ORG/es/x?y#z",
        "https://example.org/en/12",
        "https://example.org/ES/",
        "https://notexample.org/es/",
        "ftp://a.b.com/de/",
        "http://com/fr/",
        "http://x.com?/de/",
        "http://É.com:80/de/",
        "http://x.net/?next=http://y.com/de/",
        "://",
    ]
    return {
        "documents": {
            "doc_id": ids,
            "text": all_texts,
            "lang": [("en", None)[doc_id % 9 == 0] for doc_id in ids],
            "source": [
                ("web", "web", "books", "Code", "ältere", None)[doc_id % 6]
                for doc_id in ids
            ],
            "n_chars": [len(text) if text else None for text in all_texts],
        },
        "labels": {
            "doc_id": ids[:201],
            "toxic": [toxic for _, toxic in labelled] + [None],
        },
        "embeddings": {"vec_id": range(420), "embedding": vectors},
        "conversations": dict(
            zip(("conv_id", "turn", "role", "text"), zip(*generate_chat_turns(300)))
        ),
        "pages": {"page_id": range(len(urls)), "url": urls},
    }
