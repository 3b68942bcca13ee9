"""The prefix tree, spelling variants and archive conversion against plain versions of the same."""

import gzip
import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from feedstar.llm.prefix_trie import component_totals, prefix_trie
from feedstar.llm.spelling import spelling_forms, word_counts
from feedstar.llm.web_archives import convert_archives, digest, follow_revisits, read_arc, read_warc

TURNS = "conv_id long, turn long, role string, text string, node string, part int"


def plain_trie(conversations):
    """Each node's row, from ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        rows.add((
            convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
            sum(p not in parents for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def test_trie_of_short_long_and_empty_conversations(spark):
    # Made-up turns of a few letters, so that many conversations begin alike.
    rng = random.Random(4)
    conversations = {c: [(rng.choice("ua"), rng.choice(["é", "no", ""])) for _ in range(rng.randrange(6))] for c in range(60)}
    conversations |= {100: [("u", "é")] * 70, 101: [("u", "é")] * 40 + [("a", "no")] * 30, -5: [("u", "é")] * 40}
    rows = [(c, None if at == 0 else at, r or None, t or None, "x", 1) for c, turns in conversations.items() for at, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "no", "x", 1)], TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    expected = plain_trie(conversations)
    # The smallest limit cuts components by joins down to single nodes.
    for most in (200_000, 8):
        assert {tuple(row) for row in prefix_trie(turns, ids, most).collect()} == expected
    assert prefix_trie(turns.limit(0)).count() == 0


def test_repeated_turns_of_one_conversation(spark):
    turns = spark.createDataFrame([(1, 3, "u", "again", "", 0)] * 3 + [(1, None, "u", None, "", 0)], TURNS)
    assert sorted(row["depth"] for row in prefix_trie(turns).collect()) == [0, 1, 2, 3, 4]


def test_component_totals_of_random_forests():
    rng = random.Random(8)
    for size in (1, 2, 7, 60):
        up = [rng.randrange(-1, node) for node in range(size)]
        values = [[rng.randrange(9) for _ in up] for _ in range(2)]
        expected = [list(column) for column in values]
        for node in range(size - 1, -1, -1):
            for column in expected:
                if up[node] >= 0:
                    column[up[node]] += column[node]
        assert component_totals(up, values, [[0] * size] * 2) == expected


def near(a, b):
    """Whether one edit turns *a* into *b*, by the whole edit matrix."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1] == 1


def test_spelling_forms_against_edit_matrix(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randrange(5, 9))): rng.randrange(3, 60) for _ in range(250)}
    words |= {"abcdefgh": 40, "bcdefgh": 9, "abcdefg": 9, "abcdefghi": 8, "abcdxfgh": 3, "short": 2, "four": 90}
    known = {word: n for word, n in words.items() if len(word) >= 5 and n >= 3}
    links = {word: [other for other in known if near(word, other)] for word in known}
    form = {word: min(others, key=lambda x: (-known[x], x)) for word, others in links.items() if others}
    form = {word: other for word, other in form.items() if known[other] >= 2 * known[word]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(word, form.get(word), root(word), n, len(links[word]), known[form[word]] if word in form else None) for word, n in known.items()}
    counts = spark.createDataFrame([(word, n - 1) for word, n in words.items()] + [(word, 1) for word in words] + [(None, 9)], "word string, n long")
    assert {tuple(row) for row in spelling_forms(counts).collect()} == expected
    assert spelling_forms(counts.limit(0)).count() == 0


def test_full_lists_are_split_without_losing_a_link(spark):
    from feedstar.llm.spelling import near_words

    rng = random.Random(6)
    words = sorted({"same" + "".join(rng.choice("abc") for _ in range(rng.randrange(1, 5))) + "same" for _ in range(90)})
    rows = spark.createDataFrame([(word, 5) for word in words], "word string, n long")
    found = [tuple(row)[:2] for row in near_words(rows, most=4).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if near(a, b)}


def test_words_of_whole_texts(spark):
    docs = spark.createDataFrame([(1, "ÉTÉ été Zoo-zoo ŁA x×y"), (2, None), (None, "zoo"), (4, "")], "doc_id long, text string")
    # Only A-Z change case, and the range of letters holds the multiplication sign.
    assert {tuple(row) for row in word_counts(docs).collect()} == {("ÉtÉ", 1), ("été", 1), ("zoo", 3), ("a", 1), ("x×y", 1)}
    edited = word_counts(docs, edit=lambda key, word: word + key).collect()
    assert {("zoo1", 2), ("zoo", 1)} <= {tuple(row) for row in edited}


def arc(version, records):
    """An archive of (url, content type, block, declared length) records in the given version."""
    extra = b" 200 - - 0 made.arc" if version == 2 else b""
    about = b"%d 0 Made-up\nURL IP-address Archive-date Content-type Archive-length\n" % version
    whole = b"filedesc://made.arc 0.0.0.0 1999 text/plain%s %d\n%s\n" % (extra, len(about), about)
    for url, kind, block, length in records:
        whole += b"%s 192.0.2.7 19991231235958 %s%s %d\n%s\n" % (url, kind, extra, length or len(block), block)
    return whole


def test_archives_of_both_versions_convert(spark, scratch):
    import os

    # A payload that looks like a record boundary, one that is no UTF-8, and an empty one.
    tricky, raw, head = b"a\r\n\r\nWARC/1.1\r\n\r\nb\n", b"\xff\x00\xfe", b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\n"
    first = arc(1, [(b"http://a.example/", b"text/html", head + tricky, None), (b"dns:a.example", b"text/dns", b"192.0.2.7", None), (b"http://b.example/", b"text/html; charset=x", head + raw, None)])
    second = arc(2, [(b"http://c.example/", b"text/html", head + tricky, None), (b"http://d.example/", b"text/html", head, None), (b"http://cut.example/", b"text/html", head + b"cut", 999)])
    os.mkdir(f"{scratch}/arc")
    for name, data in (("one.arc", first), ("two.arc.gz", gzip.compress(second)), ("empty.arc", b"")):
        with open(f"{scratch}/arc/{name}", "wb") as file:
            file.write(data)
    read = {row["url"]: row for row in read_arc(spark, f"{scratch}/arc").collect()}
    assert read["http://a.example/"]["date"] == "1999-12-31T23:59:58Z" and read["dns:a.example"]["type"] == "resource"
    assert read["filedesc://made.arc"]["date"] == "1999-01-01T00:00:00Z" and read["filedesc://made.arc"]["type"] == "warcinfo"
    assert read["http://cut.example/"]["truncated"] == "unspecified"

    convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc", latest=F.col("url"))
    rows = follow_revisits(read_warc(spark, f"{scratch}/warc").checkpoint()).collect()
    back = {row["url"]: row for row in rows if row["url"]}
    assert len(rows) == 8 and sum(row["type"] == "warcinfo" for row in rows) == 2
    assert back["http://c.example/"]["type"] == "response" and bytes(back["http://c.example/"]["payload"]) == tricky
    again = back["http://a.example/"]
    assert again["type"] == "revisit" and again["payload"] is None and again["original"]["url"] == "http://c.example/"
    assert again["payload_digest"] == digest(tricky) and bytes(again["head"]) == head
    assert bytes(back["http://b.example/"]["payload"]) == raw and bytes(back["http://d.example/"]["payload"]) == b""
    assert bytes(back["dns:a.example"]["payload"]) == b"192.0.2.7"
    assert {row["record_id"] for row in rows} == {row["record_id"] for row in read.values()} | {row["record_id"] for row in rows if row["type"] == "warcinfo"}
