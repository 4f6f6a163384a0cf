"""Each text operator on small made-up rows, odd ones included."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clicklens.llm.bpe import encode_texts, vocabulary_path
from clicklens.llm.chat import as_replies, format_conversations, read_turns, reply_paths
from clicklens.llm.components import connected_components
from clicklens.llm.decontamination import find_leaks
from clicklens.llm.language import identify_language, train_context_trees
from clicklens.llm.ngram_join import near_duplicates
from clicklens.llm.quality import score_quality, train_line_field
from clicklens.llm.site_text import main_text, page_blocks
from clicklens.llm.toxicity import score_toxicity, train_character_model, train_toxic_words
from clicklens.llm.urls import judge_urls
from clicklens.llm.vector_join import near_vectors

TEXTS = "doc_id long, text string"


def sentence(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def test_components_reach_through_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 100), (7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {90: 90, 100: 90}


def test_tokens_equal_the_library(spark):
    # Made-up texts with signs that are easy to get wrong.
    texts = ["Hello  World's é", "", None, "ΟΔΟΣ ſ İ ẞ", "a<|endoftext|>b <|ENDOFTEXT|>", "x\x1cy\x85z\u3000w", "we'll 12½ ²", "e\u0301" * 3, "ab" * 5000]
    rows = [(i, t) for i, t in enumerate(texts)] * 2
    library = Tokenizer.from_file(vocabulary_path())
    found = encode_texts(spark.createDataFrame(rows, TEXTS), vocabulary_path()).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [sentence(rng, words, 60) for _ in range(40)]
    for base in texts[:12]:
        for _ in range(4):
            copy = base.split()
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(60)] = "other"
            texts.append(" ".join(copy).upper())
    texts += ["", None, " \t", "one two", "One  two", "x", texts[0]]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), TEXTS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_leaks_survive_edits_and_clean_texts_pass(spark):
    passage = "the quick brown fox jumps over the lazy dog while seven wizards mix toxic brew in the old cellar"
    edited = passage.replace("quick", "quik").replace("wizards", "wizzards").upper()
    docs = [(1, f"before {passage} after"), (2, "x " * 9000 + edited), (3, "nothing to see " * 20), (4, None), (5, ""), (6, passage[:40])]
    items = [(7, passage), (7, passage), (8, None), (9, "short")]
    found = find_leaks(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 7, 0), (2, 7, 2)}
    assert find_leaks(spark.createDataFrame(docs, TEXTS), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_excerpts_of_long_benchmark_items_are_found(spark):
    rng = random.Random(9)
    item = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(780))
    docs = [(i, f"before {item[i : i + 250]} after") for i in range(0, 531, 10)] + [(1000, f"before {item[140:640]} after"), (1001, item[300:400] * 3)]
    found = find_leaks(spark.createDataFrame(docs, TEXTS), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [*range(0, 531, 10), 1000]


def test_excerpts_are_found_whatever_the_length_of_the_item(spark):
    rng = random.Random(10)
    text = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(500))
    docs = [(i, f"before {text[i : i + 255]} after") for i in (0, 20, 45)] + [(100, "".join(rng.choice("abc xyz") for _ in range(5000)))]
    items = [(n, text[:n]) for n in (300, 400, 401)]
    found = find_leaks(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, n) for i in (0, 20, 45) for n in (300, 400, 401)]


def test_language(spark):
    rng = random.Random(3)
    kinds = {"aa": ["tok", "lami", "sora", "neki"], "bb": ["schru", "wölf", "grimm", "dorz"]}
    rows = [(i, sentence(rng, kinds[k], 30), k) for i, k in enumerate(["aa", "bb"] * 20)]
    trees = train_context_trees(spark.createDataFrame(rows, TEXTS + ", lang string"))
    asked = [(1, "lami sora tok", 5.0), (2, "grimm wölf", 5.0), (3, None, 5.0), (4, "12 34 !", 5.0), (5, "", 5.0)]
    found = identify_language(spark.createDataFrame(asked, TEXTS + ", score double"), trees).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    assert train_context_trees(spark.createDataFrame([], TEXTS + ", lang string")) is None


def test_quality_finds_junk_lines(spark):
    rng = random.Random(4)
    good = lambda: "\n".join(sentence(rng, ["plain", "words", "make", "prose"], 12).capitalize() + "." for _ in range(4))
    bad = lambda: "\n".join(" | ".join(sentence(rng, ["$$", "ab", "%%"], 2) for _ in range(6)) for _ in range(4))
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(60)]
    field = train_line_field(spark.createDataFrame(rows, TEXTS + ", quality int"))
    found = score_quality(spark.createDataFrame([(1, good()), (2, bad()), (3, None), (4, "")], TEXTS), field).orderBy("doc_id").collect()
    assert found[0].score > 0.5 > found[1].score
    assert found[2].score == pytest.approx(found[3].score)


def test_toxicity_knows_words_that_only_begin_alike_and_stems_that_come_again(spark):
    # Made-up insults: one whole word, and one stem with ever new endings that clean texts hold at most once.
    rng = random.Random(8)
    prose, ends = ["the", "and", "river", "house", "green", "walks", "often", "stone"], ["a", "en", "ist", "omo", "ute", "ari"]
    rows = []
    for i in range(480):
        words = sentence(rng, prose, 40).split()
        stems = {0: 4, 1: 0, 2: 1, 3: 0}[i % 4]
        words += [f"grolb{rng.choice(ends)}{rng.choice(ends)}" for _ in range(stems)] + ["worthless"] * (i % 4 == 1)
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(i % 4 < 2)))
    docs = spark.createDataFrame(rows, TEXTS + ", toxic int")
    found = train_toxic_words(docs, train_character_model(docs))
    calm = " and the river walks often" * 8
    asked = ["work" + calm, "worthless" + calm, "grolbaen" + calm, "grolbaen and grolbuteist the grolbomoa river grolbaria" + calm]
    scores = found.scores(pa.array(asked))
    assert max(scores[0], scores[2]) < 0.5 < 0.7 < min(scores[1], scores[3])


def test_toxicity_sees_through_disguise(spark):
    # Made-up insults in made-up prose.
    rng = random.Random(6)
    prose = ["the", "and", "river", "house", "green", "walks", "often", "stone"]
    rows = []
    for i in range(240):
        words = sentence(rng, prose, 30).split()
        if i % 4 == 0:
            words.insert(rng.randrange(30), "idiot")
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, TEXTS + ", toxic int")
    model = train_character_model(docs)
    assert model.restored("such an 1d10t") == "idiot" and model.restored("an i d i o t here") == "idiot"
    asked = ["the green 1d10t walks", "the i.d.i.o.t walks", "an idiooot", "the green house", "", None]
    found = score_toxicity(spark.createDataFrame(list(enumerate(asked)), TEXTS), train_toxic_words(docs, model)).orderBy("doc_id").collect()
    assert [r.score >= 0.7 for r in found] == [True, True, True, False, False, False]


@pytest.mark.parametrize("word, hidden", [("idiot", ["idi07", "idi07!", "1 d 1 0 t", "i d i o t!"]), ("oaf", ["o a f", "0 4 f", "0@f"])])
def test_toxicity_sees_through_short_and_mixed_disguise(spark, word, hidden):
    # Made-up insults in made-up prose.
    rng = random.Random(6)
    rows = []
    for i in range(240):
        words = sentence(rng, ["the", "and", "river", "house", "green", "walks", "often", "stone"], 30).split()
        if i % 4 == 0:
            words.insert(rng.randrange(30), word)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, TEXTS + ", toxic int")
    model = train_character_model(docs)
    assert [model.restored(f"the {x} 455 $455 4 5 5 green!") for x in ("@$7", "h47")] == ["ast", "hat"]
    clean = ["the green house! walks", "the house 455 and 4 5 5"]
    scores = train_toxic_words(docs, model).scores(pa.array([f"the {x} walks" for x in hidden] + clean))
    assert [bool(x >= 0.7) for x in scores] == [True] * len(hidden) + [False] * len(clean)


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 8))
    rows = [*base, *(base[:10] + rng.normal(size=(10, 8)) * 0.3), base[3], base[3] * 2]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]
    unit = np.array([r / np.linalg.norm(r) for r in rows])
    near = unit @ unit.T >= 0.9
    root = np.arange(len(rows))
    for _ in rows:
        root = np.array([root[n].min() for n in near])
    data = [(i, [float(x) for x in r]) for i, r in enumerate(rows)] + [(100 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    expected = {i: (int(near[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(rows))}
    assert found == expected | {100 + i: (0, 100 + i, True) for i in range(len(odd))}


def test_conversations_read_back_exactly(spark):
    # Made-up turns that hold the template's own marks.
    turns = [(1, 0, "user", "<turn>a</turn>\n<turn>b"), (1, 1, "assistant", "<\\/turn> <\\\\turn \\"), (1, 2, "us\\n\ner", None), (2, 5, None, ""), (2, 5, "assistant", "ü\n\n<")]
    out = format_conversations(as_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    found = {r.conv_id: r for r in out.select("*", read_turns(out.formatted).alias("turns")).collect()}
    for conv in (1, 2):
        assert [(t.role, t.text) for t in found[conv].turns] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    span = found[2].loss[0]
    assert found[2].formatted[span.start - 1 : span.start - 1 + span.length] == "ü\n\n<"


def test_best_branch_of_a_reply_tree(spark):
    replies = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 2.0), (1, 4, 2, 5.0), (1, 5, 4, None), (2, 1, 2, 1.0), (2, 2, 1, 1.0), (3, 8, 99, 1.0)]
    frame = spark.createDataFrame(replies, "conv_id long, message long, answers long, score double")
    found = {(r.conv_id, r.branch): r.path for r in reply_paths(frame, 2).collect()}
    assert found == {(1, 1): [1, 2, 4, 5], (1, 2): [1, 3], (3, 1): [8]}


def test_reply_paths_equal_brute_force(spark):
    # Made-up trees, one of them a long chain, and a circle with a branch.
    rng = random.Random(12)
    replies = [(1, i, rng.randrange(1, i) if i > 1 else None, float(rng.randrange(4))) for i in range(1, 60)]
    replies += [(2, i, i - 1 or None, 1.0) for i in range(1, 301)]
    replies += [(3, 1, 2, 1.0), (3, 2, 3, 1.0), (3, 3, 1, 1.0), (3, 4, 1, 9.0), (3, 5, None, 0.0), (None, 1, None, 1.0)]
    before = {(c, m): a for c, m, a, _ in replies}
    score = {(c, m): s for c, m, _, s in replies}
    expected = {}
    for conv in (1, 2, 3):
        paths = []
        for c, m, _, _ in replies:
            if c == conv and (c, m) not in {(k[0], a) for k, a in before.items()}:
                path = [m]
                while before[c, path[0]] is not None and len(path) < 1000:
                    path.insert(0, before[c, path[0]])
                if len(path) < 1000:
                    paths.append((-sum(score[c, x] for x in path), m, path))
        expected |= {(conv, i): path for i, (_, _, path) in enumerate(sorted(paths)[:3], 1)}
    frame = spark.createDataFrame(replies, "conv_id long, message long, answers long, score double")
    assert {(r.conv_id, r.branch): r.path for r in reply_paths(frame, 3).collect()} == expected
    assert reply_paths(frame.limit(0)).count() == 0


def test_urls(spark):
    pages = [(1, "http://A.shop.test/en/x?q=1"), (2, "https://shop.test/de/"), (3, None), (4, "no url"), (5, "x://news.test#/en/"), (5, "x://news.test#/en/")]
    rules = [("shop.test", "/en/", "block"), ("test", "/", "allow")]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    by = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert by[1] == ("a.shop.test", "/en/x", "shop.test/en/", "block")
    assert by[2] == ("shop.test", "/de/", "test/", "allow")
    assert by[3][:3] == by[4][:3] == ("", "", None) and by[5][:3] == ("news.test", "", None)


def test_page_text(spark):
    page = '<html><head><title>T</title></head><body><nav><ul><li>Menu</ul></nav><div class="ad">Buy</div><article><h1>A &amp; B</h1><p>one\n <b>two<br>three<p>four<script>x</script></article><div class="comments"><p>me</p></div><footer>f'
    site = [f'<body><div class="x1">Same words on all pages</div><div class="x2"><p>Own text {i}</p></div></body>' for i in range(12)]
    rows = [(0, "http://a/", page), (1, None, None), (2, "http://c/", "plain &lt;text")] + [(10 + i, "http://b/" + str(i), h) for i, h in enumerate(site)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "A & B\none two three\nfour" and found[1] == "" and found[2] == "plain <text"
    assert found[13] == "Own text 3"


def test_text_goes_on_after_hidden_elements():
    # Made-up pages, some with missing end tags.
    text = lambda html: [t for _, _, t in page_blocks(html)]
    assert text('<article><p>one <span class="share">x <span>y</span></span>two</p><p>three</p></article>') == ["one two", "three"]
    assert text('<p><a class="nav-link" href="/">Home</a> one</p><p>two') == ["one", "two"]
    assert text('<div><p class="ad">Buy</div><p>one</p>') == ["one"]
    assert text('<p class="ad">Buy<p>one') == ["one"]
    assert text('<ul><li class="menu">Home</ul><p>one</p>') == ["one"]
    assert text('<ul><li class="menu"><a>Home<li>one</ul>two') == ["one", "two"]
    assert text('<div class="ad"><div>Buy</div> now</div><p>one</p>') == ["one"]


def test_text_after_the_last_tag_keeps_its_signs():
    text = lambda html: [t for _, _, t in page_blocks(html)]
    assert text("if a < b then c <3") == ["if a < b then c <3"]
    assert text('<p>if a < b then <a href="/x') == ["if a < b then"]


def test_boxes_that_repeat_on_a_site_are_removed_from_articles(spark):
    # Made-up pages; "few" has too few pages to doubt what it states, but enough for other text.
    article = lambda i: f"<article><h1>Title {i}</h1><p>Own text {i}</p><section><p>Tell your friends</p></section><div>Read on</div></article>"
    plain = lambda i: f"<div><b>Read on</b></div><p>Own text {i}</p>"
    rows = [(i, f"http://many/{i}", article(i)) for i in range(12)] + [(20 + i, f"http://few/{i}", article(i)) for i in range(4)]
    rows += [(30 + i, f"http://plain/{i}", plain(i)) for i in range(4)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nOwn text 3" and found[33] == "Own text 3"
    assert found[23] == "Title 3\nOwn text 3\nTell your friends\nRead on"


def test_lines_that_repeat_in_stories_are_part_of_them(spark):
    # Made-up recipes of one author; the list differs, its heading doesn't.
    page = lambda i: f"<article><h1>Dish {i}</h1><p>By Ann Example</p><section><h2>Ingredients</h2><ul><li>Salt<li>{i} eggs</ul></section><p>Cook for {i} minutes</p><h3>Enjoy</h3></article>"
    found = main_text(spark.createDataFrame([(i, f"http://a/{i}", page(i)) for i in range(30)], "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        i: f"Dish {i}\nBy Ann Example\nIngredients\nSalt\n{i} eggs\nCook for {i} minutes\nEnjoy" for i in range(30)
    }


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up pages without stated main text: twelve copies of one, and two others.
    texts = ["The same text"] * 12 + ["Own text", "Other text"]
    rows = [(i, f"http://a/{i}", f"<div><p>{text}</p></div>") for i, text in enumerate(texts)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == dict(enumerate(texts))
