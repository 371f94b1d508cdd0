"""Corpus operators against brute-force versions on small made-up texts, odd rows included."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from casebook.llm import benchmark_overlap, exact_copies, hash_tables, language, ngram_model, page_text, personal_data, pieces, quality, simhash, token_files

SYLLABLES = ["ba", "ko", "ti", "Re", "lu", "né", "st"]


def lower_ascii(text) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(pick: random.Random, words: int) -> str:
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up documents: copies, near copies, null, blank, one long one, and odd white space."""
    pick = random.Random(5)
    own = [sentence(pick, pick.randint(1, 60)) for _ in range(40)]
    near = [own[0] + " more", own[1].replace(" ", "\n", 1)]
    return [*own, own[3], own[3], *near, None, None, "", "  ", "one", "a  b \n\n c\t", sentence(pick, 20_000), "▁ 😀\x00", "x" * 300]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").cache()


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    weak = lambda text: F.lit("same")  # every hash collides
    for content_hash in (F.md5, weak):
        found = {r.doc_id: tuple(r)[1:] for r in exact_copies.copy_groups(docs, content_hash=content_hash).collect()}
        for i, t in enumerate(texts):
            own = groups[t or ""]
            assert found[i] == (max(own), len(own), i == max(own), hashlib.sha256((t or "").encode()).hexdigest())
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}


def test_benchmark_passages(spark, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    items = {"long": " ".join(texts[-3].split()[5000:5030]), "short": "One", "none": "?!", "null": None}
    windows = defaultdict(set)
    for name, text in items.items():
        words = word.findall(lower(text))
        size = min(len(words), 10)
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k : k + size])].add(name)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for block_bytes in (1 << 20, 100):
        found = {r.doc_id: r for r in benchmark_overlap.mark_passages(docs, benchmark, block_bytes).collect()}
        for i, text in enumerate(texts):
            words, hit, names = word.findall(lower(text)), set(), set()
            for size in {len(w) for w in windows}:
                for k in range(len(words) - size + 1):
                    if own := windows.get(tuple(words[k : k + size])):
                        hit |= set(range(k, k + size))
                        names |= own
            assert (found[i].n_words, found[i]["items"]) == (len(words), sorted(names))
            assert {w for s in found[i].hit for w in range(s.start, s.end)} == hit


def test_near_copies(docs, texts):
    def own_print(text):
        words = re.findall("[^\x20\x09-\x0D]+", lower_ascii(text))
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1 if n else 0)]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [own_print(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_copy_groups(docs).collect()}
    assert found == dict(enumerate(zip(prints, root)))


def test_token_files_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    found, start = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(token_files.write_token_files(docs, path)).collect()}, 0
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packed_integers_round_trip():
    values = np.array([0, 255, 256, 65_535, 65_536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        assert token_files.unpack(n, *token_files.pack(values[:n])).tolist() == values[:n].tolist()


def test_pieces_match_the_library_and_decode(docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = pieces.load_pieces(path)
    for r in pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect():
        text = texts[r.doc_id] or ""
        assert r.text == text
        if "▁" not in text:  # the library takes this mark for a space
            assert r.ids == library.encode(text)


def test_pieces_of_words_of_any_length(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pick = random.Random(8)
    # Made up: runs without spaces around and far above the length that Spark folds by itself.
    rows = ["".join(pick.choices("etaoinsh中文の9é", k=k)) for k in (58, 59, 60, 61, 62, 63, 200_000)] + ["a" * 5000, " " * 70 + "b"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: (r.ids, r.text) for r in pieces.encode_pieces(docs, pieces.load_pieces(path), with_text=True).collect()}
    assert found == {i: (library.encode(t), t) for i, t in enumerate(rows)}


def test_word_probabilities_sum_to_one(spark):
    pick = random.Random(2)
    rows = [(i, sentence(pick, 30)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = ngram_model.fit_triples(docs)
    words = sorted({w for _, t in rows for w in t.encode().lower().split()})
    first = words[3].decode()
    ask = [(i, f"{first} {w.decode()}") for i, w in enumerate([*words, b"unseen"])] + [(-1, first), (-2, None)]
    scores = {r.doc_id: r for r in ngram_model.score_texts(spark.createDataFrame(ask, "doc_id long, text string"), model).collect()}
    scorer, total = ngram_model.TripleScorer(model), 0.0
    for tokens in ngram_model.read_tokens(pa.array([t or "" for _, t in ask])):
        found = 10 ** scorer.score(tokens)[2]
        total += found[tokens.bounds[:-1][: len(words) + 1] + 1].sum() + found[tokens.bounds[-2] - 1]
    assert total == pytest.approx(1)
    assert scores[-2].n_tokens == 1


def plain_discounts(counts) -> list[float]:
    n = [sum(c == k for c in counts) for k in range(5)]
    share = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
    found = [k - (k + 1) * share * n[k + 1] / n[k] if n[k] and n[k + 1] else 0.5 for k in (1, 2, 3)]
    return [0.0, *(d if 0 < d < k else 0.5 for k, d in enumerate(found, 1))]


def test_word_probabilities_match_plain_counts(spark):
    pick = random.Random(8)
    texts = [" ".join(pick.choices("a b c d E é".split(), [9, 5, 3, 2, 1, 1], k=pick.randint(0, 12))) for _ in range(80)] + [None]

    def triples(text):
        words = ["<s>", "<s>", *re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)), "</s>"]
        return list(zip(words, words[1:], words[2:]))

    three = Counter(t for text in texts for t in triples(text))
    two = Counter(t[1:] for t in three)
    one = Counter(t[1] for t in two)
    known = [plain_discounts(c.values()) for c in (one, two, three)]

    def chance(word, before):
        if not before:
            kept = max(one[word] - known[0][min(one[word], 3)], 0)
            return (kept + sum(known[0][min(c, 3)] for c in one.values()) / (len(one) + 1)) / len(two)
        counts, discounts = (three, known[2]) if len(before) == 2 else (two, known[1])
        after = {t[-1]: c for t, c in counts.items() if t[:-1] == before}
        shorter = chance(word, before[1:])
        if not after:
            return shorter
        own, total = after.get(word, 0), sum(after.values())
        return (max(own - discounts[min(own, 3)], 0) + sum(discounts[min(c, 3)] for c in after.values()) * shorter) / total

    ask = [*texts, "a b z a", "z z", "e É a b c d"]
    model = ngram_model.fit_triples(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = ngram_model.score_texts(spark.createDataFrame(list(enumerate(ask)), "doc_id long, text string"), model).collect()
    assert len(got) == len(ask)
    for row in got:
        assert row.score == pytest.approx(sum(math.log10(chance(t[2], t[:2])) for t in triples(ask[row.doc_id])))


def test_more_shards_than_files_kept_open(spark, monkeypatch):
    # Made-up words in many small shards, with only a few of these open at a time.
    pick = random.Random(4)
    docs = spark.createDataFrame([(i, sentence(pick, 40)) for i in range(50)], "doc_id long, text string")
    few = ngram_model.fit_triples(docs)
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", 20)
    many = ngram_model.fit_triples(docs)
    assert many.shards > 200
    own = pa.array([r.text for r in docs.collect()])
    monkeypatch.setattr(hash_tables, "OPEN_SHARDS", 3)
    scorers = [ngram_model.TripleScorer(model) for model in (few, many)]
    for tokens in ngram_model.read_tokens(own):
        first, second = (scorer.score(tokens) for scorer in scorers)
        assert all((a == b).all() for a, b in zip(first, second))
    assert len(scorers[1].triples.files.open) <= 3
    # A look-up of many keys opens a bounded number of files, however many shards there are.
    assert len(os.listdir(scorers[1].words.files.root)) <= hash_tables.FILES < many.shards


def test_keys_that_differ_in_their_last_bits_are_sorted():
    keys = np.array([9 << 50 | low for low in (3, 1, 2, 1, 0)] + [7], np.uint64)
    order, found = hash_tables.sort_keys(keys)
    assert order.tolist() == np.argsort(keys, kind="stable").tolist()
    assert found.tolist() == sorted(keys.tolist())
    distinct, first, number = hash_tables.group_keys(keys)
    assert len(distinct) == 5 and (keys[first] == distinct).all() and (distinct[number] == keys).all()


def test_word_depends_on_the_two_before_it(spark):
    # After "b" alone, "x" and "y" are equally likely.
    rows = [(i, t) for i, t in enumerate(["a b x", "c b y"] * 20)]
    model = ngram_model.fit_triples(spark.createDataFrame(rows, "doc_id long, text string"))
    ask = spark.createDataFrame([(1, "a b x"), (2, "a b y"), (3, "c b x"), (4, "c b y")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in ngram_model.score_texts(ask, model).collect()}
    assert min(score[1], score[4]) > max(score[2], score[3]) + 1


def test_known_formats_match_plain_patterns():
    pick = random.Random(1)
    parts = ["a", "@", ".", "1", "255", "-", "b@c.d", "+", "(", " ", "_", "4539 1488 0343 6467", "9", "é"]  # made up
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 14)))
        assert list(personal_data.emails(text)) == [m.span() for m in mail.finditer(text)]


def test_pattern_finds_identifier_of_unknown_format(spark):
    # Made-up addresses and one made-up member number in the same context.
    rows = [(i, f"please contact user{i}@mail.example now") for i in range(20)] + [(99, "please contact M-778812345 now"), (100, None)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[99].found == ["id:15:26"] and found[3].base == ["email:15:33"] and found[100].base == []


def test_identifiers_among_many_of_their_kind(spark):
    # Made-up addresses, member numbers in groups, and amounts in a context of their own.
    rows = [(i, f"to join please contact user{i}@mail.example now or later") for i in range(14)]
    rows += [(20 + i, f"to join please contact 555 {i}23 456{i} now or later") for i in range(6)]
    rows += [(40 + i, f"they sold about {i}{i} of them for user{i}@mail.example today") for i in range(10)]
    rows += [(60, "they sold about 77x88 of them")]
    found = {r.doc_id: r.found for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: f for i, f in found.items() if f} == {20 + i: ["id:23:35"] for i in range(6)}


def test_known_formats_equal_plain_patterns():
    pick = random.Random(6)
    ip = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (ip, lambda t: all(int(part) <= 255 for part in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(d := re.sub("[^0-9]", "", t)) <= 19 and check_digit(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(re.sub("[^0-9]", "", t)) <= 15),
    }
    check_digit = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
    texts = ["".join(pick.choices("0123456789..-- +()@aé", k=pick.randint(0, 90))) for _ in range(3000)]
    texts += ["4111 1111 1111 1111 and 4111-1111-1111-1112", "1.2.3.4.5.6.7.8", "+49 (0)30 123456 x", "256.1.1.1 255.001.1.1"]
    for text in texts:
        want = [(kind, *m.span()) for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m[0])]
        assert personal_data.known_formats(text) == want


def test_language_and_quality_of_odd_rows(spark):
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choices(["the", "and", "with"] if i % 2 else ["der", "und", "mit"], k=12)), "en" if i % 2 else "de") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    ask = spark.createDataFrame([(1, "withal andy"), (2, "undt mitt"), (3, None), (4, "12 ½ ² !"), (5, "")], "doc_id long, text string")
    assert [r.lang_pred for r in language.predict_languages(ask, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    noisy = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    scored = quality.quality_scores(noisy.select("doc_id", "text"), quality.fit_quality(noisy, labels))
    assert all((r.score > 0.7) == (r.doc_id % 2 == 1) for r in scored.collect())
    assert quality.quality_scores(ask, quality.fit_quality(docs.limit(0), labels.limit(0))).count() == 5


def test_main_text_labels_never_go_back():
    page = page_text.read_page("<div><p>in</p><aside><p>out</p></aside></div><p>after")
    chance = np.array([0.1, 0.9, 0.9, 0.1, 0.6, 0.2])[: len(page.tags)]
    chosen = page_text.main_elements(page, chance)
    assert page_text.join_text(page, chosen) == "in"
    assert page_text.join_text(page_text.read_page(None), np.ones(1, bool)) == ""


def test_languages_with_little_text_draw_no_others(spark):
    pick = random.Random(5)
    words = {lang: [f"{start}{a}{b}" for a in SYLLABLES for b in SYLLABLES] for lang, start in (("en", "th"), ("de", "sch"))}
    rows = [(i, " ".join(pick.choices(words[lang], k=40)), lang) for i, lang in enumerate(["en", "de"] * 100)]
    rows += [(900, "zu fo mi", "xx"), (901, "12 34", "yy")]
    rows += [(1000 + i, "vava vovo", "copies") for i in range(400)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_documents=100)
    assert model.languages == ["copies", "de", "en", "xx"]
    ask = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(ask, model).collect()}
    assert all(found[i] == lang for i, _, lang in rows if lang != "yy")


def test_main_text_of_pages_in_other_layouts(spark, data_dir):
    """Made-up pages: comments below the article, German class names, and text directly in the article."""
    told = ["The council met on Tuesday to discuss the new bridge, and after a long debate it agreed to build it next year."]
    told.append("Work will start in spring, said the mayor, who had asked for more money from the state. Two roads will be closed.")
    links = "<ul>" + "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "News", "Sport", "Weather")) + "</ul>"
    text = "<h1>Bridge agreed</h1>" + "".join(f"<p>{t}</p>" for t in told)
    made = {
        "comments": f'<header>{links}</header><article>{text}</article><div class="feedback"><h3>3 comments</h3><p><b>Ann</b> I like it.</p><p><b>Bob</b> Too expensive, as always.</p></div>',
        "german": f'<div class="kopf">{links}</div><div class="inhalt">{text}</div><div class="fuss">Impressum <a href="/d">Datenschutz</a></div>',
        "direct": f'<nav>{links}</nav><article>{told[0]}<div class="ad">Buy now!</div>{told[1]}</article><footer>Copyright 2020</footer>',
    }
    pages = spark.createDataFrame([(k, "", f"<body>{v}</body>") for k, v in made.items()], "page_id string, url string, html string")
    source = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    trees = page_text.fit_main_text(source)
    found = {r.page_id: r.text.split("\n\n") for r in page_text.extract_main_text(pages, trees).collect()}
    assert found == {"comments": ["Bridge agreed", *told], "german": ["Bridge agreed", *told], "direct": told}

    # The articles of the stored pages stand in one element each.
    whole = lambda html: page_text.join_text(page := page_text.read_page(html), np.ones(len(page.tags), bool))
    html = {r.page_id: r.html for r in source.collect()}
    for r in page_text.extract_main_text(source, trees).collect():
        assert r.text == whole(re.search("<article>.*</article>", html[r.page_id], re.S)[0])


def test_main_text_of_many_copies_of_few_pages(spark):
    html = "<html><body><nav><a href=/>home</a></nav><article><h1>Title {0}</h1><p>The story of number {0} is told here at some length.</p></article></body></html>"
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("").alias("url"), F.format_string(html.replace("{0}", "%1$d"), F.col("id") % 2).alias("html"))
    trees = page_text.fit_main_text(pages, sample_pages=2)
    assert trees is not None
    assert page_text.extract_main_text(pages, trees).filter(F.col("text").contains("is told here")).count() == 3000


def test_main_text_features_tell_what_an_element_lies_in():
    """A heading right in an article, or in a notice within it."""
    page = page_text.read_page("<article><h2>Title</h2><aside><h2>Title</h2></aside></article>")
    features = page_text.node_features(page, np.zeros(page_text.TOKEN_HASHES))
    groups = [[tag in group for group in page_text.TAG_GROUPS] for tag in ("article", "aside")]
    inside = [features[i, -len(page_text.TAG_GROUPS) :].tolist() for i, tag in enumerate(page.tags) if tag == "h2"]
    assert inside == groups


def test_main_text_is_learned_in_one_task(spark, monkeypatch):
    """Each further task would store statistics of its own for every level of every tree."""
    monkeypatch.setattr(page_text, "TREES", 5)
    html = "<body><nav><a href=/>home</a></nav><article><p>The story of number %d is told here at some length.</p></article></body>"
    pages = spark.range(40).select(F.format_string(html, "id").alias("html"))
    spark.sparkContext.setJobGroup("main text", "learning")
    try:
        assert page_text.fit_main_text(pages) is not None
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("main text") for stage in tracker.getJobInfo(job).stageIds]
    assert np.median([stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks]) == 1


def test_quality_tells_texts_apart_by_their_words(spark):
    # Made-up words of equal lengths in the same punctuation, so only the vocabulary differs.
    pick = random.Random(6)
    words = [[f"{start}{a}{b}" for a in "aeiou" for b in "klmnprst"] for start in ("ba", "du")]
    rows = [(i, ". ".join(" ".join(pick.sample(words[i % 2], 8)) for _ in range(5)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.filter("doc_id < 300").select("doc_id", "quality"))
    scored = quality.quality_scores(docs.filter("doc_id >= 300").select("doc_id", "text"), model).collect()
    assert all((r.score >= quality.THRESHOLD) == (r.doc_id % 2 == 1) for r in scored)


def test_near_copy_search_shuffles_its_grid_points(spark, capsys):
    pairs = simhash.near_fingerprints(spark.range(200).select(F.xxhash64("id").alias("fingerprint")))
    pairs.collect()
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
