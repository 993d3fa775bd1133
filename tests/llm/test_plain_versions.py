"""Sharding, mixing and URL rules against versions in plain Python that hold everything in memory."""

from __future__ import annotations

import math
import random
import re
import struct
import zlib
from collections import defaultdict

import pytest
import xxhash

from reelrank.llm import mixing, sharding, url_rules


def _hash(*values) -> int:
    """Spark's xxhash64: each value is hashed with the hash so far as seed; nulls leave it as it is."""
    seed = 42
    for v in values:
        if v is not None:
            seed = xxhash.xxh64_intdigest(v if isinstance(v, bytes) else struct.pack("<q", v), seed)
    return seed - 2**64 if seed >= 2**63 else seed


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: three sources and none, repeated ids, missing ids and texts."""
    pick = random.Random(4)
    made = [(i if i % 17 else 17, " ".join(["word"] * pick.choice([1, 3, 40, 200, 900])) + f" {i}", pick.choice(["a", "b", "b", "b", "c", None])) for i in range(1, 301)]
    return made + [(None, "no id", "a"), (400, None, "c"), (401, " \t", "b"), (402, "é x", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


@pytest.mark.parametrize("shards,key", [(24, 0), (7, 3)])
def test_shard_and_slot_follow_from_the_permuted_row_number(docs, rows, shards, key):
    total = len(rows)
    height = math.isqrt(total - 1) + 1
    width = -(-total // height)

    def once(x: int) -> int:
        r, c = divmod(x, width)
        for i in range(key * sharding.ROUNDS * 2, key * sharding.ROUNDS * 2 + sharding.ROUNDS):
            r, c = ((r + _hash(c, i)) % height, c) if i % 2 == 0 else (r, (c + _hash(r, i)) % width)
        return r * width + c

    sized = [(doc_id, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for doc_id, t, _ in rows]
    sized.sort(key=lambda d: (_hash(d[0]) % sharding.RANGES, d[0] is not None, d[0] or 0, d[2], d[1]))
    expected = []
    for number, d in enumerate(sized):
        at = once(number)
        while at >= total:
            at = once(at)
        expected.append((*d, "rows", at % shards, at // shards))
    assert sorted(map(tuple, sharding.shard_documents(docs, shards, key).collect()), key=str) == sorted(expected, key=str)


def _targets(sizes: dict, weights: tuple, share: float, most: float) -> dict:
    """Share out the words by weight, and what sources can't take among the others, until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped: set = set()
    while True:
        free = [s for s in names if s not in capped]
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        target = {s: most * sizes[s] if s in capped else left * weight[s] / sum(weight[f] for f in free) for s in names}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("tilt", [0.0, 0.2])
def test_mix_takes_documents_in_order_of_their_odds(docs, rows, tilt):
    most, sources = 2, defaultdict(list)
    for doc_id, text, source in rows:
        size = len(re.findall(mixing.WORD, text or ""))
        seed = xxhash.xxh64_intdigest(struct.pack("<i", 9), 42)
        for value in ([] if doc_id is None else [struct.pack("<q", doc_id)]) + [(text or "").encode()]:
            seed = xxhash.xxh64_intdigest(value, seed)
        sources[source].append((doc_id, size, seed))
    sizes = {s: sum(d[1] for d in members) for s, members in sources.items()}
    target = _targets(sizes, (3, 1, 2), 1.5, most)
    expected = []
    for source, members in sources.items():
        factor = target[source] / sizes[source]
        mean = sum(n * n / (n + 500) for _, n, _ in members) / sizes[source]
        slope = max(0.0, min(tilt, (most / factor - 1) / (1 - mean)))
        ranked = []
        for doc_id, n, draw in members:
            due = round(min(most, factor * (1 + slope * (n / (n + 500) - mean))), 9)
            sure, chance, u = math.floor(due), due % 1, ((draw >> 11) + 0.5) / 2**53
            odds = u * (1 - chance) / ((1 - u) * chance) if chance else math.inf
            ranked.append((odds, draw - 2**64 if draw >= 2**63 else draw, doc_id, n, sure))
        ranked.sort(key=lambda r: r[:2])
        missing, filled = target[source] - sum(n * sure for *_, n, sure in ranked), 0
        for _, _, doc_id, n, sure in ranked:
            filled += n
            copies = min(most, sure + (filled - n / 2 <= missing)) if n else 0
            expected.append((doc_id, n, sizes[source], round(target[source], 6), copies, copies * n))
    got = [(r.doc_id, r.size, r.source_size, round(r.target, 6), r.copies, r.taken) for r in mixing.mix_sources(docs, (3, 1, 2), 1.5, most, seed=9, tilt=tilt).select(
        "doc_id", "size", "source_size", "target", "copies", "taken").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def _parts(url: str | None) -> tuple[str, str, str]:
    if url is None or "://" not in url:
        return "", "", ""
    rest = url.split("://", 1)[1].split("#", 1)[0]
    place, mark, query = rest.partition("?")
    host, slash, path = place.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path, mark + query


def test_verdicts_match_a_walk_over_aliases(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("org", "/x", "block"), ("org", "/x/ok", "allow")]
    pick = random.Random(8)

    def url() -> str:
        return (pick.choice(["http", "https"]) + "://" + pick.choice(["", "www.", "A.", "my"]) + pick.choice(["example.com", "Site.net", "b.org", "com", "ÄB.io"])
                + pick.choice(["", "/", "/en/", "/en", "/es/1", "/x", "/x/ok", "/y/://"]) + pick.choice(["", "", "?q=/en/", "#/es/", "?a#b"]))

    urls = [url() for _ in range(400)] + [None, "", "no scheme/en/", "://net/es/", "http://", "http://net"]
    pairs = [(url(), url()) for _ in range(25)] + [(None, url()), ("x", "y")]

    def rule(parts: tuple[str, str, str]) -> tuple[str, str] | None:
        fits = [(h + p, v) for h, p, v in rules if ("." + parts[0]).endswith("." + h) and parts[1].startswith(p)]
        return max(fits, key=lambda r: len(r[0]), default=None)

    near = defaultdict(set)
    for a, b in pairs:
        if _parts(a)[0] and _parts(b)[0]:
            near[_parts(a)].add(_parts(b))
            near[_parts(b)].add(_parts(a))

    def by_aliases(start: tuple[str, str, str]) -> str:
        seen, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        verdicts = {r[1] for r in map(rule, seen) if r} if near[start] else set()
        return "allow" if "allow" in verdicts or not verdicts else "block"

    expected = []
    for i, u in enumerate(urls):
        found = rule(_parts(u))
        expected.append((i, *_parts(u)[:2], found[0] if found else None, found[1] if found else by_aliases(_parts(u))))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame(pairs, "url string, target string")
    assert sorted(map(tuple, url_rules.judge_urls(pages, links, rules).collect())) == expected
    assert {e[4] for e in expected if e[3] is None} == {"allow", "block"}
