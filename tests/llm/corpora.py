"""Small test corpora. All prose is synthetic, generated from random syllables."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

SYLLABLES = {
    "en": "th er in on an re ed ing tion st ly wh ea ou ble".split(),
    "de": "sch ung keit ein ver lich ch ge be tz pf ü ö ä heit".split(),
    "ru": "ст ов ени пр ко ра на ли ость ый за по не то ж".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12345 !!!",
    "It's 3.14, isn't it?  We'll   see\n\n\nsoon ",
    "a  <|endoftext|> b<|endoftext|><|startoftext|>\n<|endoftext|.",
    "no  break  space 　wide  em \x85next \x1c\x1f\x00 end",
    "Ünï ÉCOLE é ́x ΟΔΟΣ. İstanbul 漢字かな 😀😀 a≠b �",
    "a" * 3000,
]


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def smallest_reachable(ids, edges) -> dict:
    """Map each ID to the minimum ID in its connected component, using union-find."""
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
