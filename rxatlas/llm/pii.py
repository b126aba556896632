"""Personal data in texts: patterns with checks, and a semi-Markov conditional random field for the rest.

Four kinds of spans are found by pattern: e-mail addresses, IP addresses, card numbers and telephone
numbers. Where a pattern's match fails its check, or personal data is written in another way, a model looks
at the place again. It scores whole candidate segments by features of the segment (its digit groups, its
checksum, its surroundings) and picks boundaries and kinds together, by dynamic programming over
segments of bounded length. It is trained on spans that the patterns found, also set side by side and
written in other ways, and on numbers that are no personal data.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.llm.frames import add_columns
from rxatlas.operators.materialize import materialize

KINDS = ("email", "ip", "card", "phone")
#: Documents whose spans the model learns from, on average, the most spans of a kind, and the most characters of one.
SAMPLE, EXAMPLES, EXAMPLE = 20_000, 80, 200
#: Tokens of the longest segment: an address with several names before and many after the sign.
LONGEST = 24

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERS = re.compile(r"[+(]{0,2}[0-9](?:[ ().+-]{0,3}[0-9])++")
_AT = re.compile(r"@|[(\[]at[)\]]")
_TOKEN = re.compile(r"[(\[](?:at|dot)[)\]]|[0-9]+|[A-Za-z]+|[^\sA-Za-z0-9]")
#: In a text with a sign, each run that an address may be made of is one token, however long.
_ADDRESS_TOKEN = re.compile(r"[(\[](?:at|dot)[)\]]|[\w.%+-]+|[^\s\w.%+-]")
_BEFORE_AT = re.compile(r" ?[\w.%+-]++(?: ?[)\]]tod[(\[] ?[\w.%+-]++)*+")  # of the text read backwards
_AFTER_AT = re.compile(r" ?[\w-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]++)++")
_JOINT = r"(?:[.@]| ?[(\[](?:at|dot)[)\]] ?)"
_GOES_ON, _CAME_BEFORE = re.compile(rf"{_JOINT}[\w-]"), re.compile(rf"[\w-]{_JOINT}$")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def small_parts(address: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in address.split("."))


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of each match that passes its check; for each kind, leftmost and without overlap."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            found.append((start, host.end(), "email"))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if small_parts(m.group())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m.group())) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def doubtful(text: str, base: list[Span]) -> list[tuple[int, int]]:
    """Places outside the base spans that may hold personal data: long numbers, and marks of an address."""
    places = [m.span() for m in _NUMBERS.finditer(text) if m.end() - m.start() >= 9]
    if "@" in text or "at)" in text or "at]" in text:
        last = 0  # an address does not go past another sign
        for m in _AT.finditer(text):
            left, right = _BEFORE_AT.match(text[last : m.start()][::-1]), _AFTER_AT.match(text, m.end())
            if left and right:
                places.append((m.start() - left.end(), right.end()))
            last = m.end()
    out, cut, k = [], sorted((s[0], s[1]) for s in base), 0
    for start, end in sorted(places):
        start = max(start, out[-1][1]) if out else start
        while k < len(cut) and cut[k][1] <= start:
            k += 1
        j = k
        while j < len(cut) and cut[j][0] < end:
            if cut[j][0] - start >= 7:
                out.append((start, cut[j][0]))
            start = max(start, cut[j][1])
            j += 1
        if end - start >= 7:
            out.append((start, end))
    return out


def features(region: str, start: int, end: int) -> list[str]:
    """Features of a whole segment of a region."""
    s = region[start:end]
    groups = re.findall("[0-9]+", s)
    n = sum(map(len, groups))
    out = [f"digits={min(n, 20)}", f"groups={'-'.join(str(min(len(g), 20)) for g in groups[:6])}", f"first={'9' if s[0].isdigit() else s[0] if not s[0].isalpha() else 'a'}"]
    out.append(f"luhn={n >= 14 and n <= 19 and luhn(''.join(groups))}")
    out.append(f"address={s.count('.') == 3 and len(groups) == 4 and _NOT_DIGIT.sub('', s.replace('.', '')) == s.replace('.', '') and small_parts(s)}")
    out.append(f"at={bool(_AT.search(s))},{'.' in s or 'dot' in s}")
    out.append(f"cut={bool(_CAME_BEFORE.search(region[max(0, start - 8) : start]))},{bool(_GOES_ON.match(region, end))}")
    out.append(f"brackets={s.count('(') == s.count(')')}")
    out.append(f"edges={start == 0 or region[start - 1] == ' '},{end == len(region) or region[end] == ' '}")
    return out


def segments(region: str) -> tuple[int, list[tuple[int, int, int, int, list[str]]]]:
    """Number of tokens, and (first token, token after, start, end, features) of each candidate segment."""
    tokens = [m.span() for m in (_ADDRESS_TOKEN if _AT.search(region) else _TOKEN).finditer(region)]
    out = []
    for i, (start, _) in enumerate(tokens):
        for j in range(i, min(i + LONGEST, len(tokens))):
            end = tokens[j][1]
            if region[end - 1].isalnum() and (sum(c.isdigit() for c in region[start:end]) >= 4 or _AT.search(region[start:end])):
                out.append((i, j + 1, start, end, features(region, start, end)))
    return len(tokens), out


class SegmentModel:
    """Weights of a semi-Markov conditional random field; a token outside of all segments scores 0."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights or {}

    def scored(self, found: list) -> list[tuple[int, int, int, int, str, list[str], float]]:
        w = self.weights
        return [(i, j, a, b, kind, fs, sum(w.get((kind, f), 0.0) for f in fs)) for i, j, a, b, fs in found for kind in KINDS]

    def spans(self, region: str) -> list[Span]:
        """The best choice of segments and kinds."""
        n, found = segments(region)
        ending = defaultdict(list)
        for s in self.scored(found):
            if s[6] > 0:
                ending[s[1]].append(s)
        best, taken = [0.0] * (n + 1), [None] * (n + 1)
        for j in range(1, n + 1):
            best[j] = best[j - 1]
            for s in ending[j]:
                if best[s[0]] + s[6] > best[j]:
                    best[j], taken[j] = best[s[0]] + s[6], s
        out, j = [], n
        while j > 0:
            if taken[j]:
                out.append((taken[j][2], taken[j][3], taken[j][4]))
                j = taken[j][0]
            else:
                j -= 1
        return out[::-1]

    def learn(self, found: tuple, gold: set[Span], rate: float) -> None:
        """One step towards a higher probability of the true segmentation among all of them."""
        n, candidates = found
        edges = self.scored(candidates)
        ending, starting = defaultdict(list), defaultdict(list)
        for s in edges:
            ending[s[1]].append(s)
            starting[s[0]].append(s)
        add = lambda values: (m := max(values)) + math.log(sum(math.exp(v - m) for v in values))
        ahead, back = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            ahead[j] = add([ahead[j - 1], *(ahead[s[0]] + s[6] for s in ending[j])])
        for i in range(n - 1, -1, -1):
            back[i] = add([back[i + 1], *(back[s[1]] + s[6] for s in starting[i])])
        for i, j, a, b, kind, fs, score in edges:
            step = ((a, b, kind) in gold) - math.exp(ahead[i] + score + back[j] - ahead[n])
            if abs(step) > 1e-3:
                for f in fs:
                    self.weights[kind, f] = self.weights.get((kind, f), 0.0) * (1 - 1e-4) + rate * step


def train(examples: dict[str, list[str]], epochs: int = 6, seed: int = 3) -> SegmentModel:
    """Learn from personal data of each kind, alone, in pairs and written in other ways, and from other numbers."""
    rng, regions = random.Random(seed), []
    single = [(text, kind) for kind in KINDS for text in examples.get(kind, [])]
    for text, kind in single:
        regions.append([(text, kind)])
        if kind == "phone":
            regions.append([(re.sub(r"^\+[0-9]{1,3} (?=\()", "", text), kind)])
        if kind == "email":
            regions.append([(text.replace("@", " [at] ").replace(".", " [dot] "), kind)])
        if kind == "card":  # with a wrong check digit it is only a number
            regions.append([(text[:-1] + str((int(text[-1]) + rng.randint(1, 9)) % 10), None)])
        regions.append([(text, kind), rng.choice(single)])
        regions.append([("".join(rng.choice("0123456789") for _ in range(rng.choice((8, 9, 11, 12, 20)))), None)])
    model, ready = SegmentModel(), []
    for parts in regions:
        region, gold = "", set()
        for text, kind in parts:
            region += " " if region else ""
            if kind:
                gold.add((len(region), len(region) + len(text), kind))
            region += text
        ready.append((segments(region), gold))
    for epoch in range(epochs):
        rng.shuffle(ready)
        for found, gold in ready:
            model.learn(found, gold, 0.3 / (1 + epoch))
    return model


def fit_segment_model(docs: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text") -> SegmentModel:
    """Train on spans that the patterns find in about ``sample`` documents, picked by the hash of their key."""
    rate = min(1.0, sample / max(1, docs.count()))
    picked = docs.where(F.pmod(F.xxhash64(F.col(key), F.lit(9)), F.lit(1 << 30)) < int(rate * (1 << 30)))

    def start():
        return lambda texts: [[[{"kind": k, "value": t[a:b]} for a, b, k in pattern_spans(t or "") if b - a <= EXAMPLE] for t in texts]]

    found = add_columns(picked.select(F.col(text).alias("text")), [F.col("text")], start, "found array<struct<kind:string,value:string>>")
    spans = materialize(found.select(F.explode("found").alias("f")).select("f.kind", "f.value").distinct())
    return train({k: [r["value"] for r in spans.where(F.col("kind") == k).orderBy(F.xxhash64("value"), "value").limit(EXAMPLES).collect()] for k in KINDS})


def find_personal_data(docs: DataFrame, model: SegmentModel, text: str = "text") -> DataFrame:
    """Add ``base`` and ``found`` to each row: spans from the patterns, and those with the model's spans.

    A span has ``start`` and ``end`` in characters, end exclusive, and ``kind``. Base spans of different kinds may
    overlap; the model's spans overlap none. Null and empty texts have no spans.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = "array<struct<start:long,end:long,kind:string>>"

    def start():
        m = sent.value

        def work(texts):
            bases, alls = [], []
            for t in texts:
                base = pattern_spans(t) if t else []
                more = [(a + x, a + y, k) for a, b in doubtful(t, base) for x, y, k in m.spans(t[a:b])] if t else []
                whole = sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2]))) if more else base
                for out, spans in ((bases, base), (alls, whole)):
                    out.append([{"start": a, "end": b, "kind": k} for a, b, k in spans])
            return [bases, alls]

        return work

    return add_columns(docs, [F.col(text)], start, f"base {schema}, found {schema}")


def written(spans: str) -> F.Column:
    """Spans as kind:start:end, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark, folder: str) -> DataFrame:
    """Personal data in every document: how many of each kind by pattern, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = find_personal_data(docs, fit_segment_model(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return marked.select("doc_id", *[count(k) for k in KINDS], F.sha2(written("base"), 256).alias("base_sha256"), written("found").alias("spans"))
