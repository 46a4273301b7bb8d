"""Personal data in texts, and terms near it that give it away.

Patterns find e-mail addresses, IPv4 addresses, card numbers and phone numbers. A found value is an
entity to protect. Masking it is not enough if a word next to it tells which value it was, so the
words within NEAR words of each entity are measured over the whole corpus: with p the share of the
documents holding a term in which it stands near the entity, knowing the term leaves -log2 p bits
of doubt about the entity (its information content less the pointwise mutual information of both).
A term that leaves REMOVE_BITS at most is removed, one that leaves GENERALISE_BITS at most is
replaced by its general kind. What addresses of one mail domain or numbers of one network have in common
is protected in the same way as a single value.

A few observations prove little, so p is shrunk by n / (n + DOUBT) for n different texts: a term seen in one
text, however often that text is copied, always leaves more than GENERALISE_BITS.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaysight.llm.store import landed, small

KINDS = ("email", "ip", "card", "phone")
NEAR = 5
DOUBT = 1.2
REMOVE_BITS = 0.5
GENERALISE_BITS = 1.0
SPANS = "ARRAY<STRUCT<kind: STRING, start: INT, `end`: INT>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, index of the kind in KINDS, end) of the text, in order, in time linear in its length."""
    found = []
    if "@" in text:
        free = 0  # where the last address ended
        for m in _DOMAIN.finditer(text):
            left = max(free, text.rfind("@", free, m.start()) + 1)
            name = m.start() - left - len(text[left:m.start()].rstrip(_LOCAL))
            if name:
                found.append((m.start() - name, 0, m.end()))
                free = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _near(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[str, list[re.Match]]]:
    """Each entity with the words around it that belong to no found value."""
    parts, last = [], 0
    for start, _, end in spans:
        if end > last:
            parts += [text[last:start], " " * (end - max(start, last))]
            last = end
    words = list(_WORD.finditer("".join(parts) + text[last:])) if spans else []
    starts = [m.start() for m in words]
    for start, kind, end in spans:
        before, after = bisect.bisect_left(starts, start), bisect.bisect_left(starts, end)
        near = words[max(0, before - NEAR):before] + words[after:after + NEAR]
        for entity in _entities(text[start:end], kind):
            yield entity, near


def _entities(value: str, kind: int) -> list[str]:
    """What a found value gives away: itself, and the mail domain or network that it belongs to."""
    if KINDS[kind] == "email":
        return [value, value[value.rindex("@"):]]
    return [value, value.rsplit(".", 2)[0] + "."] if KINDS[kind] == "ip" else [value]


def _entity_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entity and term, once per text."""
    for batch in batches:
        found = []
        for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist()):
            near = _near(text, personal_data(text)) if text else ()
            found += [(key, *pair) for pair in {(entity, m[0].lower()): None for entity, words in near for m in words}]
        columns = [*zip(*found)] if found else [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
            ["text_key", "entity", "term"])


def telling_terms(docs: DataFrame) -> DataFrame:
    """Terms near personal data that give it away: text_key, and terms: ARRAY<STRUCT<entity, term, bits>>.

    One row per text of `docs` (text; xxhash64 is its key) that holds such terms.
    """
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    near = landed(texts.mapInArrow(_entity_terms, "text_key BIGINT, entity STRING, term STRING"), "near-entities")
    often = (near.groupBy("entity", "term", "text_key").agg(F.count("*").alias("texts"))
             .groupBy("entity", "term").agg(F.sum("texts").alias("texts"), F.count("*").alias("different")).where("different > 1"))
    often = landed(often, "entity-terms")
    words = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("term"))
    everywhere = words.groupBy("term").agg(F.count("*").alias("all_texts"))  # summed before the join, so it meets each term once
    share = F.least(F.lit(1.0), F.col("texts") / F.col("all_texts")) * F.col("different") / (F.col("different") + DOUBT)
    bits = -F.log2(share)
    telling = often.join(everywhere, "term").withColumn("bits", bits).where(F.col("bits") <= GENERALISE_BITS)
    return (near.select("text_key", "entity", "term").distinct().join(telling.select("entity", "term", "bits"), ["entity", "term"])
            .groupBy("text_key").agg(F.collect_list(F.struct("entity", "term", "bits")).alias("terms")))


def _all_spans(text: str, terms: list[dict] | None) -> list[tuple[int, int, int]]:
    spans = personal_data(text)
    if terms:
        bits = {(t["entity"], t["term"]): t["bits"] for t in terms}
        found = {}
        for entity, words in _near(text, spans):
            for m in words:
                b = bits.get((entity, m[0].lower()))
                if b is not None:
                    found[m.span()] = min(b, found.get(m.span(), b))
        spans = sorted(spans + [(s, len(KINDS) + (b > REMOVE_BITS), e) for (s, e), b in found.items()])
    return spans


def find_spans(docs: DataFrame, to: str = "spans") -> DataFrame:
    """Add column `to` with what must not stay in the text: ARRAY<STRUCT<kind, start, end>>.

    Kinds are those of KINDS, `term` for a term to remove and `hint` for one to generalise; offsets count
    code points, end exclusive. Null and empty texts have no spans.
    """
    kinds = pa.array([*KINDS, "term", "hint"])

    @F.arrow_udf(SPANS)
    def spans_of(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, terms in columns:
            found = [_all_spans(t, own) if t else [] for t, own in zip(texts.to_pylist(), terms.to_pylist())]
            flat = np.array([s for spans in found for s in spans], np.int64).reshape(-1, 3)
            first = np.concatenate([[0], np.cumsum([len(s) for s in found])])
            yield pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(
                [kinds.take(pa.array(flat[:, 1])), pa.array(flat[:, 0], pa.int32()), pa.array(flat[:, 2], pa.int32())],
                ["kind", "start", "end"]))
    return _with_telling_terms(docs, to, spans_of)


def mask(docs: DataFrame) -> DataFrame:
    """Replace all that find_spans finds in `text` by its kind in brackets; terms to remove leave nothing."""
    @F.arrow_udf("string")
    def masked(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, terms in columns:
            yield pa.array([_masked(t, _all_spans(t, own)) if t else t for t, own in zip(texts.to_pylist(), terms.to_pylist())], pa.string())
    return _with_telling_terms(docs, "text", masked).select(*docs.columns)


def _with_telling_terms(docs: DataFrame, to: str, function) -> DataFrame:
    """Set column `to` to function(text, the text's telling terms)."""
    telling = small(landed(telling_terms(docs), "telling-terms"), entries="terms")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_key"))
    return rows.join(telling, "text_key", "left").select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c != to), function("row.text", "terms").alias(to))


def _masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            out.append(text[last:start])
            word = text[start:end]
            hint = "number" if word.isdigit() else "name" if word[0].isupper() else "word"
            out.append("" if kind == len(KINDS) else f"[{(*KINDS, '', hint)[kind].upper()}]")
        last = max(last, end)
    return "".join(out) + text[last:]
