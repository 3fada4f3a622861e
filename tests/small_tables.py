"""Small input tables with known topics and edge-case rows.

All words, sites and articles, including the corrupt bytes, are synthetic test data.
"""

import random
from datetime import datetime, timedelta, timezone

import numpy as np

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
NAN, INF = float("nan"), float("inf")
N_TOPICS = 6
FIELDS = ["日  期", "作  者", "正  文"]
FILLERS = ["的", "了", "和", "我们"]


def make_han_word(offset: int, length: int) -> str:
    return "".join(chr(0x5100 + offset + i) for i in range(length))


TOPICS = [
    [make_han_word(3 * (15 * t + w), 2 + w % 2) for w in range(15)]
    for t in range(N_TOPICS)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t　",
    "的了的",
    "研究生命起源",
    '\xa0 "Blue Bay"\tblue bay \\ ＢＡＹ 12.5 \r',
    "😀𠂚喹𠂚😀",
    "哈" * 301,
    "first\r\nsecond\rthird\nfourth",
]


def _sample_words(rng: random.Random, topic: int, n: int) -> list[str]:
    return [
        rng.choice(FILLERS if rng.random() < 0.2 else TOPICS[topic]) for _ in range(n)
    ]


def _build_word_lists() -> dict:
    entries = [("base", word, 5000, "u") for word in FILLERS]
    for words in TOPICS:
        entries += [
            ("base", word, 100 + i, "nv"[i % 2]) for i, word in enumerate(words)
        ]
    entries += [
        ("base", term, freq, None)
        for term, freq in {
            "研究": 100,
            "研究生": 20,
            "生命": 80,
            "命": 5,
            "起源": 50,
        }.items()
    ]
    entries += [
        ("base", "哈哈", 40, "o"),
        ("base", "哈哈哈", 40, "o"),
        ("base", "𠂚喹", 9, "nr"),
    ]
    entries += [("sights", word, None, "ns") for word in TOPICS[0][:4]]
    entries += [("sights", " Blue Bay　", 30, "ns"), ("sights", None, 3, "n")]
    entries += [("food", word, 700, None) for word in TOPICS[1][:3] + TOPICS[0][:1]]
    entries += [("food", TOPICS[2][0], 0, "n"), ("food", TOPICS[2][1], -4, "n")]
    entries += [("food", " ", 2, "n")]
    entries += [("inline", field, None, None) for field in FIELDS]
    stop_lines = [
        ("general", line)
        for line in ["的 ", "的", "了\r", "，", "The", "我们　", "", None]
    ]
    stop_lines += [("news", line) for line in ["和", "【", "】\t", "正  文", " "]]
    return {
        "dict_entries": [(i + 1, *entry) for i, entry in enumerate(entries)],
        "stop_lines": [(i, *line) for i, line in enumerate(stop_lines)],
    }


def _build_notes(rng: random.Random) -> list[tuple]:
    bodies = EDGE_CASE_TEXTS + ["".join(_sample_words(rng, 0, 900))]
    for n in range(150):
        bodies.append(
            "，".join("".join(_sample_words(rng, n % N_TOPICS, 5)) for _ in range(3))
        )
    sites = ["big.example"] * 5 + ["small.example", "", None]
    notes = [
        (
            3 * i - 5,
            rng.randrange(90),
            "lone.example" if i == 20 else rng.choice(sites),
            None if i % 17 == 0 else START + timedelta(hours=9 * rng.randrange(8)),
            body,
        )
        for i, body in enumerate(bodies)
    ]
    return rng.sample(notes + notes[::7], len(notes) + len(notes[::7]))


def _build_article(rng: random.Random, topic: int, line_end: str) -> str:
    values = [
        "20240105",
        make_han_word(900 + rng.randrange(50), 3),
        "".join(_sample_words(rng, topic, 30)),
    ]
    return "".join(
        f"【 {field} 】{value}{line_end}" for field, value in zip(FIELDS, values)
    )


def _build_news(rng: random.Random) -> dict:
    files = {
        f"s{n % 4}/part {n % 3}/{n % 4 + 1}{n}.{rng.choice(['txt', 'TXT'])}": _build_article(
            rng, n % 4, rng.choice(["\r\n", "\n", "\r"])
        ).encode(
            "gbk"
        )
        for n in range(80)
    }
    files |= {
        "top.txt": b"no section\tand a tab",
        "s0/10.TXT.TXT": b"a\n\n\r\nb",
        "s1/10.TXT.TXT": b"a\n\n\r\nb",
        "s1/_hidden.txt": b"\xd6\xd0\xff\xce\xc4\x81 \xd6",
        "s1/.dot/.x+y%20.txt": b"\n",
        "s2/empty.txt": b"",
        "s2/lost.txt": None,
        "s3/名.gz": b"not a text name",
        "s9/only lost.txt": None,
    }
    lines = [
        f"{n % 4 + 1}{n}.txt\t{_build_article(rng, n % 4, ' ')}" for n in range(100)
    ]
    lines += [None, "", "no tab.txt", ".txt\tno name", "1.TXT\tcase", "2.txt\t"]
    lines += ["a.txt.txt\tx.txt\t y "]
    return {
        "news_files": [
            (path, START - timedelta(days=30 * i), content)
            for i, (path, content) in enumerate(files.items())
        ],
        "news_lines": [(2 * i, line) for i, line in enumerate(lines + lines[:3])],
    }


def _build_reviews(rng: random.Random) -> dict:
    topics = [rng.randrange(N_TOPICS) for _ in range(400)]
    lines = [
        " ".join(_sample_words(rng, topic, rng.randrange(8, 25))) + " "
        for topic in topics
    ]
    base_words, (word_a, word_b) = TOPICS[3][:8], TOPICS[4][:2]
    edge_cases = [
        " ".join(rng.sample(base_words * (1 + n % 3), 8 * (1 + n % 3)))
        for n in range(14)
    ]
    edge_cases += [" ".join([*base_words, word]) for word in TOPICS[5]]
    edge_cases += [f"{word_a} " * (300 + 9 * n) + word_b for n in range(12)]
    edge_cases += (
        EDGE_CASE_TEXTS + ["a b ， 的"] * 9 + ["The THE the Été a_b x　y rare"]
    )
    lines, topics = lines + edge_cases, topics + [3] * 29 + [4] * 12 + [11] * 3 + [
        None
    ] * (len(edge_cases) - 44)
    labels = [
        (n, topic and topic * 2)
        for n, topic in enumerate(topics)
        if n % 5 < 2 or n > 435
    ]
    return {
        "review_tokens": [(n, line) for n, line in enumerate(lines) if n % 50 != 1],
        "review_texts": [(n, line) for n, line in enumerate(lines) if n % 45 != 5],
        "review_labels": labels + [(9000, 77)],
    }


def _build_predictions(rng: random.Random) -> list[tuple]:
    names = [f"{rng.choice('11123aA😀')}{n}.txt" for n in range(120)]
    rows = [
        (name, "close", ord(name[0]) % 7 if rng.random() < 0.8 else -1)
        for name in names
    ]
    rows += [(name, "random", rng.choice([0, 5, 9, None])) for name in names[20:] * 2]
    rows += [(name, "one_cluster", 4) for name in names]
    rows += [(name, "one_class", len(name)) for name in names if name[0] == "1"]
    rows += [(f"{c}.txt", "singletons", i) for i, c in enumerate("xyz")]
    return rows + [
        (names[0], "one_row", 0),
        (names[0], "unassigned", None),
        ("", "close", 2),
    ]


def _build_points(rng: np.random.Generator) -> list[tuple]:
    line_points = np.column_stack([np.arange(150) * 0.03 - 2, np.zeros(150)])
    # The midpoint is a border point of both adjacent clusters and must not merge them.
    bridge = [[20 + sign * dx, 9.0] for sign in (1, -1) for dx in [0.19] + [0.3] * 9]
    bridge.append([20.0, 9.0])
    groups = [
        rng.normal([5, -3], 0.25, (150, 2)),
        line_points,
        rng.uniform(-30, 30, (60, 2)),
        np.tile([-25.0, 25.0], (40, 1)),
        np.array(bridge + [[0.0, -0.0], [-0.0, 0.0], [-1e-30, 0.2]]),
    ]
    points = [(vec.tolist(), i % 3) for i, group in enumerate(groups) for vec in group]
    invalid_vectors = [None, [], [1.0], [1.0, None], [NAN, 1.0], [1.0, -INF], [1.0] * 3]
    points += [(vec, 0) for vec in invalid_vectors]
    ids = 2 * rng.permutation(len(points)) - 9
    return [
        (int(n), vec, None if n % 11 == 0 else label)
        for n, (vec, label) in zip(ids, points)
    ]


def _build_vectors(rng: np.random.Generator) -> dict:
    topics = rng.normal(0, 0.3, (8, 100))
    samples = topics[rng.integers(8, size=200)] + rng.normal(0, 0.15, (200, 100))
    dense_clusters = [samples[i] + rng.normal(0, 0.033, (18, 100)) for i in range(3)]
    matrix = np.vstack(
        [samples, *dense_clusters, np.tile(samples[9], (30, 1)), np.zeros((2, 100))]
    )
    matrix = np.vstack([matrix, -matrix[-1:]])
    matrix[:, 7] = 0
    invalid_vectors = [
        None,
        [],
        [0.5] * 99,
        [None] * 100,
        [NAN] + [0.0] * 99,
        [0.0] * 99 + [INF],
    ]
    centers = [
        *topics[:6].tolist(),
        topics[2].tolist(),
        [9.0] * 100,
        [NAN] * 100,
        [0.0],
    ]
    vectors = [
        (7 * i - 3, vec) for i, vec in enumerate(matrix.tolist() + invalid_vectors)
    ]
    return {
        "stored_vectors": vectors,
        "vector_feed": [(n, (9, 2, 5)[n % 3], vec) for n, vec in vectors],
        "saved_centers": [(20 - 2 * i, vec) for i, vec in enumerate(centers)],
    }


def _build_documents(rng: random.Random) -> list[tuple]:
    suffixes = {"en": "ing", "fr": "été", "de": "Über", None: "xx"}
    docs = [
        (" ".join(f"{rng.choice('bdfgklm')}{suffix}" for _ in range(40)), lang)
        for lang, suffix in list(suffixes.items()) * 12
    ]
    docs += [(text, "en") for text in [*EDGE_CASE_TEXTS, "  A\x0bb\x0c  C \n", " \n"]]
    return [(i, *doc) for i, doc in enumerate(docs + docs[:2])]


def _build_newswire() -> dict:
    """Build newswire tables: invalid gold segmentations, then three that match their text."""
    segmentations = [None, [], ["研究", None], ["研究", ""], ["研"], ["研究", "生命"]]
    segmentations += [["研究"], ["研", "究"], ["研究", "生命", "\t", "𠂚😀"]]
    words = [tokens and [(word, None) for word in tokens] for tokens in segmentations]
    return {
        "wire_texts": list(enumerate(["\u3000研究 "] * 8 + ["研究生命\t𠂚😀", None])),
        "wire_hand_tags": list(enumerate(words)),
    }


def build_tables() -> dict[str, list[tuple]]:
    """Return the rows of every test table, keyed by table name."""
    rng = random.Random(7)
    np_rng = np.random.default_rng(7)
    return {
        **_build_word_lists(),
        **_build_news(rng),
        **_build_reviews(rng),
        **_build_vectors(np_rng),
        **_build_newswire(),
        "travel_notes": _build_notes(rng),
        "run_predictions": _build_predictions(rng),
        "plane_points": _build_points(np_rng),
        "documents": _build_documents(rng),
    }
