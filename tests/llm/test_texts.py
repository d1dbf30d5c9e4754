import os
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinescope.llm import decontamination, html_text, language_id, pseudonyms, quality, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = ["", None, " ", "a  b", "a   b\n", "x \n y", "I'll don't  é ñ", "a\tb c", " lead", "trail ", "n\n\nl x", "Ünï 12 34",
             "one<|endoftext|>two", "<|endoftext|>", "a <|endoftext|> b"]


def test_best_distance_equals_dynamic_programming():
    pick = np.random.default_rng(3)
    for _ in range(60):
        item, text = ("".join(pick.choice(list("ab "), n)) for n in (int(pick.integers(1, 90)), int(pick.integers(0, 120))))
        row = list(range(len(item) + 1))
        best = row[-1]
        for char in text:
            new = [0]
            for i, own in enumerate(item):
                new.append(min(row[i] + (own != char), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        masks = {c: sum(1 << i for i, own in enumerate(item) if own == c) for c in set(item)}
        assert decontamination.best_distance(masks, len(item), text) == best


def test_benchmark_items_are_found_within_the_budget(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix a potion in the old tower at night"
    edited = item.replace("quick", "quack").replace("wizards", "wizard").upper().replace(" ", " -- ")
    changed = " ".join(w[::-1] for w in item.split())
    docs = spark.createDataFrame([(1, f"before {item} after", "x"), (2, f"before {edited}", None), (3, changed, "y"),
                                  (4, None, "z"), (5, "", "z"), (1, item, "x")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(9, item), (8, None), (7, "the")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, items).collect()
    assert sorted((r[0], r[1], r[2]) for r in found) == [(1, 9, 0), (1, 9, 0), (2, 9, 2)]
    assert sorted(r.doc_id for r in decontamination.without_benchmarks(docs, items).collect()) == [3, 4, 5]
    assert decontamination.benchmark_matches(docs, items.limit(0)).collect() == []


def test_short_benchmark_items_are_found_as_whole_words(spark, caplog):
    docs = spark.createDataFrame([(1, "Quiz: what is the capital of France?"), (2, "What is the capital of Frances"),
                                  (3, "what is the capitol of France"), (4, "问题:法国的首都是哪座城市?答案")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "What is the capital of France?"), (6, "capital"), (7, "法国的首都是哪座城市")],
                                  "item_id long, text string")
    found = decontamination.benchmark_matches(docs, items).collect()
    assert sorted(tuple(r) for r in found) == [(1, 5, 0), (4, 7, 0)]
    assert [r.args for r in caplog.records if r.name == decontamination.__name__] == [(6,)]
    assert sorted(r.doc_id for r in decontamination.without_benchmarks(docs, items).collect()) == [2, 3]


def test_languages_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, sf001).filter("held_out").join(documents, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_texts_without_letters_have_no_language(spark):
    learned = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("le chat", None),
                                     (None, "fr")], "text string, lang string")
    model = language_id.fit_language_model(learned)
    rows = language_id.identify_languages(spark.createDataFrame([(1, None), (2, "12 !?"), (3, "the cat")],
                                                                "score long, text string"), model).collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "en"] and rows[0].score == 0
    untaught = language_id.fit_language_model(learned.limit(0))
    assert [r.lang_pred for r in language_id.identify_languages(learned, untaught).collect()] == ["und"] * 4


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality.document_quality(spark, sf001).filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.95


def test_quality_scores_odd_texts(spark):
    documents = spark.createDataFrame([(1, None, 1.0), (2, "", 2.0), (3, "good text", 3.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(3, 1), (2, None), (None, 0)], "doc_id long, quality int")
    scored = quality.score_quality(documents, quality.fit_quality_model(documents, labels)).collect()
    assert len(scored) == 3 and all(0 <= r.score <= 1 for r in scored)


def test_token_files_hold_direct_encoding(spark):
    rows = [(i * 7 % len(ODD_TEXTS), text) for i, text in enumerate(ODD_TEXTS)]
    folder = token_files.scratch_location(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, TOKENIZER)
    index = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_index(spark, folder).collect()}
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for doc_id, text in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert index[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_documents_start_where_the_stream_before_them_ends(spark):
    # Made-up texts: one is very long, and files hold three documents each, so that runs fill several files.
    texts = {i: "word " * (i % 7) + "x" * (i % 3) for i in range(300)} | {151: "A long text, é! " * 60_000}
    folder = token_files.scratch_location(spark, "tokens")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 3)
    try:
        frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string")
        token_files.write_token_files(frame, folder, TOKENIZER)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    index = {r.doc_id: r for r in token_files.read_token_index(spark, folder).collect()}
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for doc_id in sorted(texts):
        size = len(tokenizer.encode(texts[doc_id], add_special_tokens=False).ids) + 1
        assert (index[doc_id].start, index[doc_id].n_tokens) == (start, size)
        start += size


def test_runs_are_ordered_by_number(spark):
    rows = spark.createDataFrame([(99_999, 0, 5), (100_000, 0, 7), (9, 0, 2), (100_000, 7, 1)],
                                 "run int, run_start long, n_tokens long")
    found = {(r.run, r.run_start): r.start for r in token_files.stream_starts(rows).collect()}
    assert found == {(9, 0): 0, (99_999, 0): 2, (100_000, 0): 7, (100_000, 7): 14}


def test_token_files_of_no_documents(spark):
    folder = token_files.scratch_location(spark, "tokens")
    nothing = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(nothing, folder, TOKENIZER)
    assert token_files.read_token_index(spark, folder).collect() == []
    assert token_files.context_limits(token_files.length_histogram(nothing, TOKENIZER)).collect() == []


def test_context_limits_of_documents(spark):
    texts = ["", None, "one two", "one two", "a " * 9000]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    for row in token_files.context_limits(token_files.length_histogram(frame, TOKENIZER)).collect():
        assert row.documents == lengths.count(row.context_limit) and row.total_tokens == sum(lengths)
        assert row.truncated_tokens == sum(min(n, row.context_limit) for n in lengths)


def test_context_limits_equal_direct_sums(spark):
    lengths = [0, 3, 3, 10, 5000, 9000]
    histogram = spark.createDataFrame([(n,) for n in lengths], "length long").groupBy("length").count() \
        .withColumnRenamed("count", "documents")
    for row in token_files.context_limits(histogram).collect():
        assert row.truncated_tokens == sum(min(n, row.context_limit) for n in lengths)
        assert row.longer_documents == sum(n > row.context_limit for n in lengths)
        assert row.total_tokens == sum(lengths)


def test_truncated_totals_of_any_limit(spark):
    lengths, limits = [3, 3, 10, 5000, 9000], [1, 3, 2048, 4096, 5000, 10000]
    histogram = spark.createDataFrame([(n,) for n in lengths], "length long").groupBy("length").count() \
        .withColumnRenamed("count", "documents")
    found = token_files.truncated_totals(token_files.context_limits(histogram), limits).collect()
    assert [tuple(r) for r in found] == [(limit, sum(min(n, limit) for n in lengths)) for limit in limits]


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    text = ("+1 (017) 555-7713, ab.42@mail.example.com 4041894974608795 and 4041894974608795; born 1999-12-31 or 31.12.1999 "
            "at 233.254.104.120, not 999.1.1.1 nor 1234567890123456 nor 3.0")
    frame = spark.createDataFrame([(1, text), (2, "card 4041-8949-7460-8795"), (3, None), (4, "")], "n_replaced long, text string")
    first, second, missing, empty = (r.text for r in pseudonyms.pseudonymise(frame, "key").collect())
    assert missing is None and empty == ""
    old, new = text.split(), first.split()
    assert len(old) == len(new) and new[3] != old[3] and new[4] != old[4] and new[4] == new[6].rstrip(";")
    assert [len(w) for w in old[:7]] == [len(w) for w in new[:7]]
    digits = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(new[4]))]
    assert sum(d - 9 if d > 9 else d for d in digits) % 10 == 0
    assert new[-5:] == old[-5:] and second != "card 4041-8949-7460-8795"


def test_numbers_keep_their_link_in_every_spelling(spark):
    # Made-up numbers.
    cards, phones = ["4111111111111111", "4111-1111-1111-1111", "4111 1111 1111 1111"], ["+1 (017) 555-7713", "+1 017.555.7713", "+1-017-555 7713"]
    frame = spark.createDataFrame([(t,) for t in cards + phones], "text string")
    new = [r.text for r in pseudonyms.pseudonymise(frame, "key").collect()]
    digits = ["".join(c for c in t if c.isdigit()) for t in new]
    assert len(set(digits[:3])) == len(set(digits[3:])) == 1 and digits[0] != cards[0] and digits[3] != "10175557713"
    assert ["".join("0" if c.isdigit() else c for c in t) for t in new] == ["".join("0" if c.isdigit() else c for c in t) for t in cards + phones]


def test_card_numbers_beside_short_numbers_are_replaced(spark):
    # Made-up card numbers; the last two have no valid check digit.
    card, fours = "4111111111111111", "4111 1111 1111 1111"
    texts = [f"{card} 123", f"{card} 12/27", f"12 {card}", f"{card}-123", f"{fours} 123", f"{fours} 12/27", f"2027 {fours}",
             f"{fours} 1227", f"{fours} {fours}", "3782 822463 10005 1234", f"{card} 1999-12-31", "41111 11111 111111 x"]
    kept = ["4111111111111112 123", "1234 5678 9012 3456 7"]
    frame = spark.createDataFrame([(t,) for t in texts + kept], "text string")
    new = [r.text for r in pseudonyms.pseudonymise(frame, "key").collect()]
    assert new[len(texts):] == kept
    assert not [t for t, n in zip(texts, new) if card in n or fours in n or "822463" in n or t == n]
    assert [n[-4:] for n in new[:2]] == [" 123", "2/27"] and new[4].endswith(" 123") and new[6].startswith("2027 ")
    assert [len(t) for t in texts] == [len(n) for n in new[:len(texts)]] and new[8][:19] == new[8][20:]


def test_search_finds_what_each_pattern_finds(spark):
    # Made-up personal data, between characters that decide whether it counts.
    values = ["ab.42@mail.example.com", "0a1b2c3d" * 4, "0A1B2C3D" * 5, "233.254.104.120", "1999-12-31", "31.12.1999", "123-45-6789",
              "+1 (017) 555-7713", "(017) 555-7713", "017.555.7713", "4111111111111111", "4111-1111-1111-1111 123", "3782 822463 10005"]
    texts = [f"{before}{value}{after}" for value in values for before in ["", "x", "é", "7", "-", ".", "(", "+", "a-", "12 "]
             for after in ["", "x", "7", "-", ".", ")", " 12/27", "-1"]] + ["", None]
    parts = [pseudonyms.EMAIL, pseudonyms.SECRET, pseudonyms.IP_ADDRESS, pseudonyms.DATE, pseudonyms.NATIONAL, pseudonyms.PHONE, pseudonyms.CARD]
    found = [pseudonyms.F.regexp_extract_all("text", pseudonyms.F.lit(p), pseudonyms.F.lit(0)) for p in (pseudonyms.PERSONAL, "|".join(parts))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", found[0].alias("one"), found[1].alias("each")).collect()
    assert [r.text for r in rows if r.one != r["each"]] == [] and sum(bool(r.one) for r in rows) > 500


def test_texts_are_split_once(spark):
    frame = pseudonyms.pseudonymise(spark.range(3).select(pseudonyms.F.col("id").cast("string").alias("text")).checkpoint(), "key")
    assert frame._jdf.queryExecution().optimizedPlan().toString().count("split(text#") == 1


def test_permuted_numbers_are_a_permutation(spark):
    values = spark.range(0, 150 * 487, 1, 4).select(pseudonyms.permuted_number(pseudonyms.F.col("id"), (150, 487), "k", "d").alias("v"))
    assert values.distinct().count() == 150 * 487
    assert values.filter("v < 0 OR v >= 150 * 487").count() == 0


@pytest.mark.parametrize("page, want", [
    ("<body><nav>menu</nav><article><h1>A &amp; B</h1><p>one\n two<p>three <b>bold</b></article><footer>f</footer>",
     "A & B\n\none two\n\nthree bold"),
    ("<div class=sidebar>x</div><div id='main-7'><p>text 1 &lt; 2</p><script>var a='</p>'</script><form>f</form></div>"
     "<div class='comments'>long long comment by a reader</div>", "text 1 < 2"),
    ("", ""), (None, ""), ("<p>", ""), ("no markup", "no markup"), ("1 < 2", "1 < 2")])
def test_main_text(page, want):
    assert html_text.main_text(page, None) == want


@pytest.mark.parametrize("page, want", [
    ("<article><h1>T</h1><p>lead</p><section id='discussion'><h2 id='related-work'>Work</h2><p>more</p></section></article>",
     "T lead Work more"),
    ("<body><div class='content has-sidebar'><p>text</p><div class='sidebar-left'>x</div></div><div class='site-footer'>f</div>",
     "text"),
    ("<header>menu</header><article><header><h1>T</h1><p>by A</p></header><p>text</p></article>", "T by A text"),
    ("<article><p class=\"a\"\">one</p><p title=it's>two</p><p>don't <math><mi>x</mi></math></p></article>", "one two don't x"),
    ("<div class='promo'><article><p>all of the text</p></article></div><p>after</p>", "all of the text after"),
    ("<div style='overflow: hidden' data-role='search'><p>text</p></div><div hidden>x</div>", "text"),
    ("<article><h1>T</h1><p>lead</p><div class='body'><p>" + "long " * 50 + "</p></div></article>", "T lead " + "long " * 50),
    ("<div><div class='top'><h1>T</h1><p>lead</p></div><div class='body'><p>" + "long " * 50 + "</p></div></div>",
     "T lead " + "long " * 50),
    ("<div class='text'><p>" + "long " * 50 + "</p></div><div class='more'><p>" + "second part " * 6 + "</p><p>end</p></div>"
     "<div class='menu'>menu</div>", "long " * 50 + "second part " * 6 + "end"),
    ("<main><p>" + "long " * 50 + "</p></main><div class='legal'>" + "small print " * 9 + "</div>", "long " * 50)])
def test_whole_article_is_kept(page, want):
    assert html_text.main_text(page, None).split() == want.split()


def test_broken_pages_take_little_time():
    started = time.perf_counter()
    assert html_text.main_text("<div class=a>" * 20_000 + "text", None) == "text"
    assert html_text.main_text("<div class=ad>" * 20_000 + "text", None) == "text"
    assert html_text.main_text("<p>text</p>" + "<a " * 350_000, None).startswith("text")
    assert html_text.main_text("text" + "<" * 1_000_000, None).startswith("text")
    assert time.perf_counter() - started < 8


def test_title_and_lead_above_the_host_path_are_kept(spark):
    page = "<body><article><h1>Title</h1><p>lead</p><div class='body'><p>" + "long running text " * 20 + "</p></div></article></body>"
    pages = spark.createDataFrame([(i, f"https://h.example/{i}", page) for i in range(3)], "page_id long, url string, html string")
    assert all(r.text.startswith("Title\n\nlead\n\nlong") for r in html_text.extract_text(pages).collect())


def test_pages_follow_their_host(spark):
    full = "<body><div class=note>{0}</div><div class='post p-{1}'><p>" + "long running text " * 20 + "</p></div></body>"
    short = "<body><div class=note>" + "aside text " * 9 + "</div><div class='post p-3'><p>tiny</p></div></body>"
    rows = [(i, f"https://h.example/{i}", full.format("n", i), "old") for i in range(3)] + \
        [(3, "https://H.example/3", short, "old"), (4, None, None, None)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[3] == "tiny" and texts[4] == "" and texts[0].startswith("long running") and "n" != texts[0][:1]


def test_encoder_handles_slices():
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    ids = [i.as_py() for part in encoder.encode(pa.array(ODD_TEXTS)) for i in part]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert ids == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]


def test_encoder_equals_whole_texts_on_mixed_characters():
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    marks = ["a", "é", "ª", "Ж", "中", "1", "²", "'s", "'", ",", ".", "_", "&", " ", "\n", "\r\n", "́", "\x00", "n't"]
    pick = np.random.default_rng(5)
    texts = ["".join(pick.choice(marks, int(pick.integers(0, 12)))) for _ in range(5000)]
    ids = [row for part in encoder.encode(pa.array(texts)) for row in part.to_pylist()]
    assert ids == [found.ids for found in Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)]
