"""Personal data against the plain patterns, and terms that give an entity away. All values are made up for the test."""

import random
import re

from quaysight.llm import pii


def plain(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        luhn = sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d)))
        if 14 <= len(d) <= 19 and luhn % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_patterns():
    r = random.Random(3)
    bits = ["a", "@", "b.c", "@x.y", ".", "1", "255", "256", "007", " ", "-", "+", "+1 555 010 ", "4111 1111 1111 1111", "(", ")", "é", "%", "_"]
    for _ in range(20_000):
        text = "".join(r.choice(bits) for _ in range(r.randrange(1, 14)))
        assert pii.personal_data(text) == plain(text), text


def test_long_texts_take_linear_time():
    for unit in ("a", "1", "1.", "a@", "+1", "1 ", "@b."):
        pii.personal_data(unit * 300_000)


def test_terms_that_tell_an_entity(spark):
    r = random.Random(1)
    fill = lambda: " ".join(f"w{r.randrange(10**6)}" for _ in range(6))
    rows = [(i, f"{fill()} Quillon the ann@example.com {fill()}") for i in range(8)]
    rows += [(20 + i, f"{fill()} the {fill()}") for i in range(40)]
    rows += [(100, None), (101, ""), (102, "mail bob@example.com twice bob@example.com")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, telling_key string")
    found = {x.doc_id: x for x in pii.find_spans(docs).collect()}
    assert len(found) == len(rows)
    for i in range(8):
        text = rows[i][1]
        assert [(s.kind, text[s.start:s.end]) for s in found[i].spans] == [("term", "Quillon"), ("email", "ann@example.com")]
    assert all(not found[i].spans for i in [*range(20, 60), 100, 101]) and len(found[102].spans) == 2
    masked = {x.doc_id: x.text for x in pii.mask(docs).collect()}
    assert masked[102] == "mail [EMAIL] twice [EMAIL]" and masked[100] is None and "Quillon" not in masked[0]


def test_terms_of_a_shared_signature(spark):
    r = random.Random(2)
    fill = lambda: " ".join(f"w{r.randrange(10**6)}" for _ in range(12))
    common = "with kind regards from the port office on pier seven"
    signed = "with kind regards from Quillon ann@example.com port office on pier seven"
    rows = [(i, f"{fill()} {signed}") for i in range(8)] + [(20 + i, f"{fill()} {common}") for i in range(40)]
    rows += [(100 + i, "one text of Brandek bob@example.com in copies") for i in range(5)]
    found = {x.doc_id: x.spans for x in pii.find_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(8):
        text = rows[i][1]
        assert [(s.kind, text[s.start:s.end]) for s in found[i]] == [("term", "Quillon"), ("email", "ann@example.com")]
    assert all(len(found[100 + i]) == 1 for i in range(5))


def test_near_words_are_found_however_far_and_few_observations_count_less(spark):
    r = random.Random(3)
    fill = lambda: " ".join(f"w{r.randrange(10**6)}" for _ in range(8))
    rows = [(i, f"{fill()} Quillon{' ' * 200}ann@example.com {'x' * 400} {fill()}") for i in range(4)]
    rows += [(10 + i, f"{fill()} Brandek please p{i}@corp.example {fill()}") for i in range(4)]  # one domain, four addresses
    rows += [(20 + i, f"{fill()} please {fill()}") for i in range(20)]
    rows += [(50, f"{fill()} Solitar zoe@single.example {fill()}")]
    found = {x.doc_id: [(s.kind, x.text[s.start:s.end]) for s in x.spans] for x in pii.find_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(("term", "Quillon") in found[i] and ("term", "x" * 400) in found[i] for i in range(4))
    assert all(found[10 + i] == [("term", "Brandek"), ("email", f"p{i}@corp.example")] for i in range(4))
    assert all(not found[20 + i] for i in range(20)) and found[50] == [("email", "zoe@single.example")]
