"""Personal data, secrets, licences, page texts, benchmark leaks and quality against plain restatements."""

import hashlib
import random
import re
import string
import time

import pytest
from pyspark.sql import functions as F

from feedstar.llm.char_tagger import labelled_examples, trained_tagger
from feedstar.llm.decontamination import PassageIndex, find_leaks, fold
from feedstar.llm.license_scan import find_licenses
from feedstar.llm.main_text import extract_main_text
from feedstar.llm.personal_data import find_personal_data
from feedstar.llm.quality import fit_quality, score_quality
from feedstar.llm.secret_scan import find_secrets

DOCS = "doc_id long, text string, spans int, _found string"


def rows(spark, texts):
    """Documents with columns whose names clash with results."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], DOCS)


def digest(spans):
    return hashlib.sha256(",".join(spans).encode()).hexdigest()


def by_id(df, *columns):
    return {row[0]: row[1:] for row in df.select("doc_id", *columns).collect()}


# All addresses, numbers, credentials and texts below are made up for the tests.


def test_personal_data(spark):
    texts = [
        None, "", "mail a.b@mail.example.com now", "a@b@c.de 256.1.1.1 10.0.0.1.5, 4111 1111 1111 1111", "+1 (017) 555-7713 or (212) 555-0147",
        "é" * 300 + " x@y.zz", "9" * 50_000 + "@", "a@b.c@d.e",
    ]
    found = by_id(find_personal_data(rows(spark, texts)), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    assert found[0] == found[1] == (0, 0, 0, 0, digest([]), "")
    assert found[2][:5] == (1, 0, 0, 0, digest(["email:5:25"]))
    assert found[3][:5] == (1, 1, 1, 0, digest(["email:2:8", "ip:19:27", "card:31:50"]))
    assert found[4][3] == 1 and "phone:21:35" in found[4][5], "the model adds numbers without a country code"
    assert found[5][5] == "email:301:307"
    assert found[6][:4] == (0, 0, 0, 0)
    assert found[7][4] == digest(["email:0:5"])


def test_tagger_on_unseen_examples():
    examples = labelled_examples(400, seed=99)
    found = trained_tagger().spans([text for text, _ in examples])
    right = sum(len(set(got) & set(true)) for got, (_, true) in zip(found, examples))
    assert right >= 0.93 * sum(len(true) for _, true in examples)
    assert right >= 0.95 * sum(map(len, found))


def test_tagger_finds_spelled_out_addresses_and_what_reading_everything_finds():
    tagger = trained_tagger()
    plain = "the river runs down to a small town where people trade cloth and grain " * 3
    address = "anna.berg (at) mail.example.com"
    text = f"{plain}{address} {plain}"
    assert tagger.spans([text]) == [[(0, len(plain), len(plain) + len(address))]]
    examples = labelled_examples(300, seed=5)
    texts = [text, *("".join(part + plain[: 40 * (i % 5)] for part, _ in examples[i : i + 6]) for i in range(0, 300, 6))]
    some = tagger.spans(texts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("feedstar.llm.char_tagger.MARKS", re.compile(r"[\s\S]"))
        assert tagger.spans(texts) == some


def test_secrets(spark):
    random = "q7Zp0Vt9Lx2Rw8Ky5Bn1Hd6"
    texts = [None, "", 'API_KEY: "abcdefgh1"', "password=short", "AKIAABCDEFGHIJKL", "x" + "0a" * 16, f"the bearer is {random} here", f"{random} alone", "ſecret=abcdefgh1"]
    found = by_id(find_secrets(rows(spark, texts)), "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert found[0] == found[1] == (0, 0, 0, digest([]), "")
    assert found[2][4] == "assign:0:19"
    assert found[3][0] == 0 and found[4][1] == 1 and found[5][2] == 1
    assert found[6][3] == digest([]) and found[6][4] == f"novel:14:{14 + len(random)}"
    assert found[7][4] == "" and found[8][0] == 0


def test_secrets_in_settings(spark):
    value = "q7Zp0Vt9Lx2Rw8Ky5Bn1Hd6"
    texts = [f"AWS_SECRET_ACCESS_KEY={value}/a+b", f"DB_PWD={value}", f"run --env=DB_PWD={value}==", "AUTH_MODE=configuration_password_field", f"COLOUR={value}"]
    found = by_id(find_secrets(rows(spark, texts)), "spans")
    assert [found[i][0] for i in range(5)] == ["novel:22:49", "novel:7:30", "novel:17:42", "", ""]


def test_secrets_of_letters_only(spark):
    texts = ["bearer qZpVtbLxRwKyBnHdTaGs", "bearer AbstractSingletonProxyFactoryBean", "token uncharacteristically", "token 20240131120000000"]
    found = by_id(find_secrets(rows(spark, texts)), "spans")
    assert [found[i][0] for i in range(4)] == ["novel:7:27", "", "", ""]


def test_ordinary_names_are_no_secrets(spark):
    names = [
        "user_profile_service_v2", "customer_subscription_total", "/v1/customer-subscription-upgrade", "getUserAccountSettings", "refresh_token_rotation_enabled",
        "monthly_recurring_revenue_report", "my-company-frontend-assets", "invoice_line_item_discounts",
    ]
    draw = random.Random(3)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=20 + i % 50)) for i in range(200)]
    around = ["the api token of {} is kept", "bearer {}", "call {} with the secret from the vault", "secret {0} and again {0}"]
    texts = [a.format(x) for x in names + keys for a in around]
    found = by_id(find_secrets(rows(spark, texts)), "spans")
    reported = [i // len(around) for i in range(len(texts)) if "novel" in found[i][0]]
    assert not [names[i] for i in reported if i < len(names)]
    assert len(reported) >= 0.99 * len(keys) * len(around)


def test_other_licenses_are_not_mislabelled(spark):
    texts = ["released under the MPL license", "released under the NIST license", "licensed under CC BY ND 4.0", "Relased undr the MIT license", "licensd under CC BY NC 4.0"]
    found = by_id(find_licenses(rows(spark, texts)), "labels")
    assert [found[i][0] for i in range(5)] == ["", "", "", "mit", "cc-by-nc"]


def test_licenses(spark):
    texts = [None, "", "Released under the MIT-License. MIT license", "Relased under the MIT Licence!", "all rights reserved", "permit licensees", "LICENSED UNDER CC BY-SA 4.0"]
    found = by_id(find_licenses(rows(spark, texts)), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    assert found[0] == found[1] == (0, 0, None, None, "", "", 0.0)
    assert found[2] == (7, 2, 3, 5, "mit", "mit", 1.0)
    assert found[3][:6] == (5, 0, None, None, "", "mit") and 0.8 < found[3][6] < 1
    assert found[4][5] == "proprietary" and found[5][5] == "" and found[6][5] == "cc-by-sa"


def test_page_texts(spark):
    article = "<article><h1>A &amp; B</h1><p>One\n two <a href=x>link</a>.<p>Three<br>four.</article>"
    pages = [
        None, "", "no  markup &lt; here",
        f"<html><body><nav><a href=1>Menu</a></nav><div class='cookie-notice'>Cookies</div>{article}<div id=comments><p>Nice!</p></div><footer>F</footer>",
        "<div>" * 5000 + "deep", "<script>var a='<p>no</p>'</script><!-- <p>no</p> --><p>yes</p>", "<nav><a>only menu</a></nav>",
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "doc_id long, html string")
    found = by_id(extract_main_text(df), "text", "n_chars")
    assert found[0] == found[1] == found[6] == ("", 0)
    assert found[2][0] == "no markup < here"
    assert found[3] == ("A & B\n\nOne two link.\n\nThree four.", 33)
    assert found[4][0] == "deep" and found[5][0] == "yes"


def test_page_texts_of_several_parts(spark):
    parts = [[f"Part {k} line {i} " + "tells more of the river and the town " * 5 for i in range(10)] for k in range(3)]
    lines = [line.strip() for part in parts for line in part]
    body = "".join("<section>" + "".join(f"<p>{line}</p>" for line in part) + "</section>" for part in parts)
    menu, end = "<div><a href=1>Menu</a> <a href=2>More</a></div>", "<div>Some firm</div>"
    pages = [f"<body>{menu}{open_}{body}{close}{end}</body>" for open_, close in (("<article>", "</article>"), ("<div>", "</div>"), ("", ""))]
    found = by_id(extract_main_text(spark.createDataFrame(list(enumerate(pages)), "doc_id long, html string")), "text")
    assert all(found[i][0].split("\n\n") == lines for i in range(3))


def test_page_texts_below_layout_names(spark):
    text = "<p>" + "The river runs down to a small town. " * 9 + "</p>"
    side = "<div class='sidebar'>Side</div><div id='site-header'>Head</div><div id='comments'><article><p>Nice!</p></article></div>"
    pages = [
        f"<body><div class='layout with-sidebar'><article>{text}</article>{side}</div></body>",
        f"<body><div id='page' class='no-comments'><div>{text}{text}</div>{side}</div></body>",
        f"<body><div id='sidebar'><article>{text}</article>{side}</div></body>",
        f"<body><form class='widget'><div>{text}{text}</div></form></body>",
    ]
    found = by_id(extract_main_text(spark.createDataFrame(list(enumerate(pages)), "doc_id long, html string")), "text")
    line = text[3:-4].strip()
    assert [found[i][0] for i in range(4)] == [line, f"{line}\n\n{line}", line, f"{line}\n\n{line}"]


def test_benchmark_leaks(spark):
    item = "Which of the seven rivers in the northern valley carries the most water in a dry summer, and why does it?"
    edited = item.replace("seven", "sevn").replace("carries", "carrries")
    other = " ".join(f"word{i % 37} and thing{i % 11}" for i in range(3000))
    texts = [None, "", item.upper(), f"{other}\n{edited} {other}", item[:60], other, "yes", "yes indeed"]
    benchmark = spark.createDataFrame([(5, item), (6, None), (None, item), (7, "Yes"), (8, "")], "item_id long, text string")
    found = by_id(find_leaks(rows(spark, texts), benchmark), "leaks")
    assert {i: [leak["item"] for leak in leaks] for i, (leaks,) in found.items()} == {0: [], 1: [], 2: [5], 3: [5], 4: [5], 5: [], 6: [7], 7: [7]}
    leak = found[3][0][0]
    assert leak["edits"] == 2 and fold(texts[3])[leak["start"] : leak["end"]] == fold(edited)
    nothing = find_leaks(rows(spark, texts), benchmark.limit(0))
    assert nothing.where(F.size("leaks") > 0).count() == 0


def test_partial_quotes_of_a_long_item(spark):
    item = " ".join(f"{word}{i * i % 97}" for i, word in enumerate("river valley summer water town cloth grain trade people small carry north".split() * 4))[:240]
    quotes = [item[at : at + size].strip() for size in (72, 100, 160) for at in range(0, 240 - size + 1)]
    edited = [quote[:30] + "#" + quote[31:] for quote in quotes]
    texts = [f"some other text {quote} and its end" for quote in quotes + edited] + [f"no quote but {item[50:90]} here"]
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    found = by_id(find_leaks(rows(spark, texts), benchmark), "leaks")
    assert [len(found[i][0]) for i in range(len(texts))] == [1] * (len(texts) - 1) + [0]


def test_quality_of_unseen_documents(spark):
    words = "the river runs down to a small town where people trade cloth and grain each day".split()
    line = lambda i: " ".join(words[(i * k) % len(words)] for k in range(1, 12)).capitalize() + "."
    good = ["\n".join(line(i + k) for k in range(1 + i % 4)) for i in range(60)]
    bad = ["\n".join(re.sub(" ", "$$$ ", line(i + k)).upper() for k in range(1 + i % 4)) for i in range(60)]
    docs = rows(spark, good + bad + [None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality")).where("doc_id % 3 > 0 and doc_id < 120")
    scores = by_id(score_quality(docs, fit_quality(docs, labels)), "score")
    assert all((scores[i][0] >= 0.7) == (i < 60) for i in range(0, 120, 3))
    assert 0 <= scores[120][0] == scores[121][0] <= 1
    unlabelled = score_quality(docs, fit_quality(docs, labels.limit(0)))
    assert unlabelled.where("score < 0.7").count() == 0


def test_quality_learns_from_all_lines(spark):
    clean = [f"The river number {i} runs down to a small town where people trade." for i in range(210)]
    junk = [f"$$$ BUY {i} NOW $$$ BUY NOW ### CLICK" for i in range(600)]
    docs = rows(spark, ["\n".join(clean[k:] + clean[:k] + (junk if k % 2 else [])) for k in range(24)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("quality")).where("doc_id < 16")
    scores = by_id(score_quality(docs, fit_quality(docs, labels)), "score")
    assert all((scores[k][0] >= 0.7) == (k % 2 == 0) for k in range(16, 24))


@pytest.mark.parametrize("scan", [find_personal_data, find_secrets, find_licenses])
def test_empty_table_and_repeated_rows(spark, scan):
    docs = rows(spark, ["token=abcdefgh1 under the MIT license, a@b.cc"])
    assert scan(docs.limit(0)).count() == 0
    assert scan(docs.union(docs)).distinct().count() == 1


def test_common_openings_cost_no_time():
    opening = "please answer the following question about"
    items = [(i, f"{opening} {hashlib.sha256(str(i).encode()).hexdigest()}{i}") for i in range(10_000)]
    index = PassageIndex(items)
    began = time.process_time()
    assert index.leaks(f"{opening} " * 100) == []
    assert time.process_time() - began < 1
    assert [leak[0] for leak in index.leaks("so " + items[77][1][20:95])] == [77]


def edits_within(wanted, text):
    """The least edits that turn any part of *text* into *wanted*, by the whole edit matrix."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(wanted, 1):
        row, above = [i], row
        for j, y in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return min(row)


def test_passages_against_edit_distance():
    rng = random.Random(3)
    item = "".join(rng.choice("abcde fgh") for _ in range(60)).strip().replace("  ", "a ")
    index, size = PassageIndex([(1, item)]), len(fold(item))
    for _ in range(300):
        text = list(fold(item))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = rng.choice(["", "x", "b"])
        text = fold("lead " + "".join(text) + " end")
        edits = edits_within(fold(item), text)
        assert [leak[3] for leak in index.leaks(text)] == ([edits] if edits <= size // 24 else [])


def test_page_texts_with_odd_markup(spark):
    text = "<p>" + "The river runs down to a small town. " * 9 + "</p>"
    line = text[3:-4].strip()
    pages = [
        f"<body><article><img alt=\"a > b < c\" src=x><a title='1 > 2'></a>{text}</article></body>",
        f"<body><header>Site</header><article><header><h1>Title</h1><p>Lead.</p></header>{text}</article></body>",
        f"<body><div><div>{text}{text}</div><div><p>It ends here.</p></div></div><div>Some firm</div></body>",
        f'<body><article><img alt="never closed>{text}</article></body>',
    ]
    found = by_id(extract_main_text(spark.createDataFrame(list(enumerate(pages)), "doc_id long, html string")), "text")
    assert [found[i][0] for i in range(3)] == [line, f"Title\n\nLead.\n\n{line}", f"{line}\n\n{line}\n\nIt ends here."]
    assert "<" not in found[3][0]
